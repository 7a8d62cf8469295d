-- Candidate pairs of radar turnaround and ADS-B visit of one aircraft starting less than an hour apart.
SELECT a.Hexcode, r.st_time AS RadarStartTime, r.time_diff AS RadarTimeDiff, a.StartTime AS ADSBStartTime,
       a.Turnaround AS ADSBTimeDiff, abs(r.st_time - a.StartTime) AS StartDiff
FROM {{adsb_ground_visits}} a JOIN {{radar_turnarounds}} r ON r.mode_s_hex = a.Hexcode AND abs(r.st_time - a.StartTime) < 3600
