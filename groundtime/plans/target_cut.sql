-- Stays of both splits with ground time strictly below 8000 s.
SELECT unnamed_0_2, split, turnaroundtime_s FROM {{stays_stacked}} s WHERE turnaroundtime_s < 8000
