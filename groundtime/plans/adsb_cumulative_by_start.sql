-- Cumulative ADS-B ground time, one row per start second (smallest address, then smallest end).
SELECT Hexcode, Turnaround, StartTime, EndTime FROM (
  SELECT hex AS Hexcode, tt AS Turnaround, s AS StartTime, e AS EndTime,
         row_number() OVER (PARTITION BY s ORDER BY hex, e) AS rn
  FROM {{adsb_cumulative_rows}} c
) WHERE rn = 1
