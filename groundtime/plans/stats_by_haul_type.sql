-- Ground-time statistics per haul type and class.
SELECT haul_type, Class, count(*) AS stays, avg(turnaroundtime_s) AS mean_s,
       quantile_cont(turnaroundtime_s, 0.5) AS median_s, quantile_cont(turnaroundtime_s, 0.9) AS p90_s
FROM {{stays_stacked}} s WHERE turnaroundtime_s IS NOT NULL AND NOT isnan(turnaroundtime_s)
GROUP BY haul_type, Class
