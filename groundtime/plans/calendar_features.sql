-- Month, day and cyclic hour, minute and second features of stay start and end.
WITH s AS (SELECT unnamed_0_2, split, try_strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS a,
                  try_strptime(end_datetime, '%Y-%m-%d %H:%M:%S') AS b FROM {{stays_stacked}} x)
SELECT unnamed_0_2, split,
  CAST(month(a) AS INTEGER) AS start_month, CAST(day(a) AS INTEGER) AS start_day,
  sin(2 * pi() * hour(a) / 24) + 1 AS start_hour_sin, cos(2 * pi() * hour(a) / 24) + 1 AS start_hour_cos,
  sin(2 * pi() * minute(a) / 60) + 1 AS start_minute_sin, cos(2 * pi() * minute(a) / 60) + 1 AS start_minute_cos,
  sin(2 * pi() * second(a) / 60) + 1 AS start_second_sin, cos(2 * pi() * second(a) / 60) + 1 AS start_second_cos,
  CAST(month(b) AS INTEGER) AS end_month, CAST(day(b) AS INTEGER) AS end_day,
  sin(2 * pi() * hour(b) / 24) + 1 AS end_hour_sin, cos(2 * pi() * hour(b) / 24) + 1 AS end_hour_cos,
  sin(2 * pi() * minute(b) / 60) + 1 AS end_minute_sin, cos(2 * pi() * minute(b) / 60) + 1 AS end_minute_cos,
  sin(2 * pi() * second(b) / 60) + 1 AS end_second_sin, cos(2 * pi() * second(b) / 60) + 1 AS end_second_cos
FROM s
