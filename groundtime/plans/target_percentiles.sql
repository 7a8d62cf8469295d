-- Exact percentiles of ground time over both splits.
WITH v AS (SELECT quantile_cont(turnaroundtime_s, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p
           FROM {{stays_stacked}} s WHERE turnaroundtime_s IS NOT NULL AND NOT isnan(turnaroundtime_s))
SELECT CAST(q AS INTEGER) AS q, p[i] AS value
FROM v, (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS q, unnest(range(1, 8)) AS i)
