-- Training stays with ground time at or below 8000 s.
SELECT * FROM stay_train WHERE turnaroundtime_s <= 8000
