-- Share of plans per airline prefix and flight type among the plan features.
WITH f AS {{plan_features}},
c AS (SELECT CASE WHEN Class = 'Commercial' THEN substr(callsign, 1, 3) ELSE 'OTHER' END AS prefix, flight_type FROM f)
SELECT prefix, flight_type, count(*) AS plans,
       count(*) / (SELECT count(*) FROM f WHERE f.flight_type = c.flight_type) AS share
FROM c GROUP BY prefix, flight_type
