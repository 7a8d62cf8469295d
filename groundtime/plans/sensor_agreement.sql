-- Per aircraft turnaround counts of each sensor, matched pairs and their duration gaps.
WITH RECURSIVE r AS (SELECT mode_s_hex AS hex, count(*) AS n FROM {{radar_turnarounds}} x GROUP BY 1),
a AS (SELECT Hexcode AS hex, count(*) AS n FROM {{adsb_ground_visits}} y GROUP BY 1),
m AS (SELECT Hexcode AS hex, count(*) AS n, avg(TTDiff) AS mean_d, max(TTDiff) AS max_d FROM {{matched_visits}} z GROUP BY 1),
h AS (SELECT hex FROM r UNION SELECT hex FROM a)
SELECT h.hex, coalesce(r.n, 0) AS radar_turnarounds, coalesce(a.n, 0) AS adsb_visits, coalesce(m.n, 0) AS matched,
       m.mean_d AS mean_tt_diff, m.max_d AS max_tt_diff
FROM h LEFT JOIN r ON r.hex = h.hex LEFT JOIN a ON a.hex = h.hex LEFT JOIN m ON m.hex = h.hex
