-- Radar turnarounds: descending return directly followed by a climbing one, 900 to 86400 s apart.
WITH usable AS (
  SELECT unnamed_0 AS row_id, mode_s_hex, climb_rate_calc AS climb,
         epoch_us(try_strptime(datetime_utc, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) / 1e6 AS t
  FROM radar_returns
  WHERE mode_s_hex IS NOT NULL AND climb_rate_calc IS NOT NULL AND NOT isnan(climb_rate_calc)
), seq AS (
  SELECT mode_s_hex, climb, t,
         lag(climb) OVER w AS prev_climb, lag(t) OVER w AS prev_t
  FROM usable WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY mode_s_hex ORDER BY t, row_id)
)
SELECT mode_s_hex, t - prev_t AS time_diff, prev_t AS st_time
FROM seq
WHERE prev_climb < 0 AND climb > 0 AND t - prev_t BETWEEN 900 AND 86400
