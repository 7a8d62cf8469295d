-- Per aircraft ground-visit count, total and median ground time, first and last start.
SELECT Hexcode, count(*) AS visits, sum(Turnaround) AS ground_s, quantile_cont(Turnaround, 0.5) AS median_s,
       make_timestamp(min(StartTime) * 1000000) AS first_start, make_timestamp(max(StartTime) * 1000000) AS last_start
FROM {{adsb_ground_visits}} v GROUP BY Hexcode
