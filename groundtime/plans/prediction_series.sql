-- Actual against predicted ground time ranked by actual, with deciles and the y=x range.
WITH p AS (SELECT * FROM {{stand_in_predictions}} x WHERE split = 'test'),
r AS (SELECT *, row_number() OVER (ORDER BY label, unnamed_0_2) AS actual_rank, count(*) OVER () AS n FROM p)
SELECT unnamed_0_2, actual_rank, CAST(ceil(10 * actual_rank / n) AS INTEGER) AS decile, label AS actual, prediction AS predicted,
       (SELECT least(min(label), min(prediction)) FROM p) AS low, (SELECT greatest(max(label), max(prediction)) FROM p) AS high
FROM r
