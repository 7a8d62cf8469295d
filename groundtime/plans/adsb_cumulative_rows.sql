-- Ground time since each aircraft's first ground message, one row per later message, 900 to 3600 s.
WITH timed AS (
  SELECT HexCode AS hex, UnixTime AS t FROM {{adsb_ground_messages}} g
  WHERE HexCode IS NOT NULL AND UnixTime IS NOT NULL
), seq AS (
  SELECT hex, t, lag(t) OVER (PARTITION BY hex ORDER BY t) AS prev_t,
         min(t) OVER (PARTITION BY hex) AS first_t
  FROM timed
)
SELECT hex, t - first_t AS tt, prev_t AS s, t AS e
FROM seq WHERE prev_t IS NOT NULL AND t - first_t BETWEEN 900 AND 3600
