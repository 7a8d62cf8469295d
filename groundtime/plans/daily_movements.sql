-- Departures and arrivals per airport and eobt day, resubmitted plans counted once.
WITH f AS (SELECT DISTINCT callsign, origin, dest, eobt FROM flight_plans
           WHERE callsign IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND eobt IS NOT NULL),
m AS (SELECT origin AS airport, CAST(try_strptime(eobt, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, 1 AS dep, 0 AS arr FROM f
      UNION ALL SELECT dest, CAST(try_strptime(eobt, '%Y-%m-%d %H:%M:%S') AS DATE), 0, 1 FROM f)
SELECT airport, day, sum(dep) AS departures, sum(arr) AS arrivals FROM m WHERE day IS NOT NULL GROUP BY airport, day
