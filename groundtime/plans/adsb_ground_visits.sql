-- ADS-B ground visits: ground messages split per aircraft at gaps over 3600 s; visits of 900 to 86400 s.
WITH timed AS (
  SELECT HexCode AS hex, UnixTime AS t FROM {{adsb_ground_messages}} g
  WHERE HexCode IS NOT NULL AND UnixTime IS NOT NULL
), flagged AS (
  SELECT hex, t, CASE WHEN lag(t) OVER (PARTITION BY hex ORDER BY t) IS NULL
                        OR t - lag(t) OVER (PARTITION BY hex ORDER BY t) > 3600 THEN 1 ELSE 0 END AS new_visit
  FROM timed
), numbered AS (
  SELECT hex, t, sum(new_visit) OVER (PARTITION BY hex ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit
  FROM flagged
), visits AS (
  SELECT hex, min(t) AS s, max(t) AS e FROM numbered GROUP BY hex, visit
)
SELECT hex AS Hexcode, e - s AS Turnaround, s AS StartTime, e AS EndTime
FROM visits WHERE e - s BETWEEN 900 AND 86400
