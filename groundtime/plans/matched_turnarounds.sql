-- Greedy one-to-one match of radar turnarounds with ADS-B turnarounds per aircraft.
WITH RECURSIVE radar_tt AS {{radar_turnarounds}}, adsb_tt AS {{adsb_cumulative_by_hex}}, cand AS (
  SELECT a.Hexcode, a.StartTime, a.EndTime, a.Turnaround,
         list({'td': r.time_diff, 'st': r.st_time} ORDER BY r.time_diff, r.st_time) AS cands
  FROM adsb_tt a JOIN radar_tt r ON r.mode_s_hex = a.Hexcode AND abs(r.st_time - a.StartTime) < 3600
  GROUP BY a.Hexcode, a.StartTime, a.EndTime, a.Turnaround
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY Hexcode ORDER BY StartTime, EndTime) AS rn FROM cand
), walk AS (
  SELECT Hexcode, rn, StartTime, Turnaround, cands[1] AS pick, [cands[1].st] AS used
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.Hexcode, s.rn, s.StartTime, s.Turnaround,
         list_filter(s.cands, lambda c: NOT list_contains(w.used, c.st))[1] AS pick,
         CASE WHEN len(list_filter(s.cands, lambda c: NOT list_contains(w.used, c.st))) > 0
              THEN list_append(w.used, list_filter(s.cands, lambda c: NOT list_contains(w.used, c.st))[1].st)
              ELSE w.used END AS used
  FROM walk w JOIN seq s ON s.Hexcode = w.Hexcode AND s.rn = w.rn + 1
)
SELECT Hexcode, pick.td AS RadarTimeDiff, pick.st AS RadarStartTime, Turnaround AS ADSBTimeDiff,
       StartTime AS ADSBStartTime, abs(pick.st - StartTime) AS StartDiff,
       abs(pick.td - Turnaround) AS TTDiff
FROM walk WHERE pick IS NOT NULL AND abs(pick.td - Turnaround) <= 6000
