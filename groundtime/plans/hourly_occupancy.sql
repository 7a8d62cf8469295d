-- Aircraft on the ground per UTC hour and the ground seconds they spent in it.
WITH v AS {{adsb_ground_visits}},
h AS (SELECT Hexcode, StartTime, EndTime, unnest(range(StartTime // 3600, (EndTime - 1) // 3600 + 1)) AS hr FROM v WHERE EndTime > StartTime),
o AS (SELECT Hexcode, hr, least(EndTime, (hr + 1) * 3600) - greatest(StartTime, hr * 3600) AS overlap FROM h)
SELECT make_timestamp(hr * 3600 * 1000000) AS hour_start, count(DISTINCT Hexcode) AS aircraft, sum(overlap) AS ground_seconds
FROM o WHERE overlap > 0 GROUP BY hr
