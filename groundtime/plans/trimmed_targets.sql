-- Stays kept by the outlier trim: below percentile 99 of all, then above percentile 1 of the rest.
WITH s AS (SELECT unnamed_0_2, split, turnaroundtime_s FROM {{stays_stacked}} x WHERE turnaroundtime_s IS NOT NULL),
u AS (SELECT quantile_cont(turnaroundtime_s, 0.99) AS upper FROM s),
below AS (SELECT s.* FROM s, u WHERE turnaroundtime_s < upper),
l AS (SELECT quantile_cont(turnaroundtime_s, 0.01) AS lower FROM below)
SELECT unnamed_0_2, split, turnaroundtime_s FROM below, l WHERE turnaroundtime_s > lower
