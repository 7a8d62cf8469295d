-- Cleaned radar returns: required fields present, readable time, level returns removed.
SELECT unnamed_0 AS row_id, mode_s_hex,
       try_strptime(datetime_utc, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS datetime_utc,
       climb_rate_calc,
       epoch_us(try_strptime(datetime_utc, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) / 1e6 AS unix_time
FROM radar_returns
WHERE mode_s_hex IS NOT NULL AND climb_rate_calc IS NOT NULL AND NOT isnan(climb_rate_calc)
  AND climb_rate_calc <> 0
  AND try_strptime(datetime_utc, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
