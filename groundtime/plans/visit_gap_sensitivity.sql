-- Ground visits of 900 to 86400 s and their median length for split gaps of 1800, 3600 and 7200 s.
WITH timed AS (
  SELECT HexCode AS hex, UnixTime AS t FROM {{adsb_ground_messages}} g
  WHERE HexCode IS NOT NULL AND UnixTime IS NOT NULL
), gaps AS (SELECT unnest([1800, 3600, 7200]) AS gap),
flagged AS (
  SELECT gap, hex, t, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > gap THEN 1 ELSE 0 END AS new_visit
  FROM timed, gaps WINDOW w AS (PARTITION BY gap, hex ORDER BY t)
), numbered AS (
  SELECT gap, hex, t, sum(new_visit) OVER (PARTITION BY gap, hex ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit
  FROM flagged
), visits AS (
  SELECT gap, hex, max(t) - min(t) AS len FROM numbered GROUP BY gap, hex, visit
)
SELECT CAST(gap AS INTEGER) AS gap, count(*) AS visits, quantile_cont(len, 0.5) AS median_s
FROM visits WHERE len BETWEEN 900 AND 86400 GROUP BY gap
