-- Airport codes with the home prefix and their use as origin and destination.
SELECT code AS icao_code, sum(o) AS as_origin, sum(d) AS as_dest FROM (
  SELECT origin AS code, 1 AS o, 0 AS d FROM flight_plans WHERE origin IS NOT NULL
  UNION ALL SELECT dest, 0, 1 FROM flight_plans WHERE dest IS NOT NULL)
WHERE starts_with(code, 'EG') GROUP BY code
