-- Label and stand-in prediction (end minus start seconds) of stays with both times readable.
SELECT unnamed_0_2, split, turnaroundtime_s AS label,
       CAST(epoch(try_strptime(end_datetime, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S')) AS DOUBLE) AS prediction
FROM {{stays_stacked}} s
WHERE turnaroundtime_s IS NOT NULL AND try_strptime(end_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
