-- Cumulative ADS-B ground time, one row per aircraft and start (smallest end wins).
SELECT hex AS Hexcode, min(tt) AS Turnaround, s AS StartTime, min(e) AS EndTime
FROM {{adsb_cumulative_rows}} c
GROUP BY hex, s
