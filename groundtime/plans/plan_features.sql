-- Plan features: civil or airline plans with flight type, haul type and commercial class by prefix.
WITH p AS {{plans_clean}},
prefixes AS (SELECT DISTINCT substr(callsign, 1, 3) AS prefix FROM flight_plans
             WHERE regexp_matches(callsign, '^\p{L}{3}\p{Nd}')),
kept AS (SELECT * FROM p WHERE milcivil = 'C' OR coalesce(regexp_matches(callsign, '^\p{L}{3}\p{Nd}'), false)),
geo AS (
  SELECT k.*, o.lat AS olat, o.lon AS olon, d.lat AS dlat, d.lon AS dlon
  FROM kept k LEFT JOIN {{airport_first}} o ON o.icao_code = k.origin LEFT JOIN {{airport_first}} d ON d.icao_code = k.dest
), dist AS (
  SELECT *, 2 * 6371.009 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM (
    SELECT *, pow(sin((radians(dlat) - radians(olat)) / 2), 2)
              + cos(radians(olat)) * cos(radians(dlat)) * pow(sin((radians(dlon) - radians(olon)) / 2), 2) AS a
    FROM geo)
)
SELECT unnamed_0, callsign, origin, dest, milcivil, aircraft_type, eobt, filed_at, route_grex, scs,
       CASE WHEN coalesce(starts_with(origin, 'EG') AND starts_with(dest, 'EG'), false) THEN 'Domestic' ELSE 'International' END AS flight_type,
       CASE WHEN km IS NULL THEN 'Unknown' WHEN km <= 1000 THEN 'Short Haul' ELSE 'Long Haul' END AS haul_type,
       CASE WHEN substr(callsign, 1, 3) IN (SELECT prefix FROM prefixes) THEN 'Commercial' ELSE 'Non-Commercial' END AS Class
FROM dist
