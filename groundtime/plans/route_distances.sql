-- Distance and haul class per distinct origin and destination pair.
WITH pairs AS (SELECT origin, dest, count(*) AS plans FROM flight_plans WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest),
geo AS (SELECT p.*, o.lat AS olat, o.lon AS olon, d.lat AS dlat, d.lon AS dlon
        FROM pairs p LEFT JOIN {{airport_first}} o ON o.icao_code = p.origin LEFT JOIN {{airport_first}} d ON d.icao_code = p.dest),
dist AS (SELECT *, 2 * 6371.009 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM (
    SELECT *, pow(sin((radians(dlat) - radians(olat)) / 2), 2)
              + cos(radians(olat)) * cos(radians(dlat)) * pow(sin((radians(dlon) - radians(olon)) / 2), 2) AS a FROM geo))
SELECT origin, dest, km AS distance_km,
       CASE WHEN km IS NULL THEN 'Unknown' WHEN km <= 1000 THEN 'Short Haul' ELSE 'Long Haul' END AS haul_type, plans
FROM dist
