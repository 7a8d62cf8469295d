-- Distinct callsigns with validity, prefix and plan count.
SELECT callsign, regexp_matches(callsign, '^\p{L}{3}\p{Nd}') AS is_valid, substr(callsign, 1, 3) AS prefix, count(*) AS plans
FROM flight_plans WHERE callsign IS NOT NULL GROUP BY callsign
