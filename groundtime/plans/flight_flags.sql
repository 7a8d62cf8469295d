-- International and long-haul flags of every stay.
SELECT unnamed_0_2, split, coalesce(flight_type = 'International', false) AS international,
       coalesce(haul_type = 'Long Haul', false) AS long_haul
FROM {{stays_stacked}} s
