-- Exact percentiles of radar start minus ADS-B start over matched visit pairs.
WITH m AS {{matched_visits}},
v AS (SELECT quantile_cont(RadarStartTime - ADSBStartTime, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS p FROM m)
SELECT CAST(q AS INTEGER) AS q, p[i] AS offset_s
FROM v, (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS q, unnest(range(1, 8)) AS i)
