-- Mean Huber loss (delta 1) per split on labels min-max scaled by the training labels.
WITH p AS {{stand_in_predictions}},
t AS (SELECT CASE WHEN max(label) - min(label) = 0 THEN 1.0 ELSE max(label) - min(label) END AS w FROM p WHERE split = 'train'),
e AS (SELECT split, (prediction - label) / w AS err FROM p, t)
SELECT split, count(*) AS rows, avg(CASE WHEN abs(err) <= 1.0 THEN 0.5 * err * err ELSE 1.0 * (abs(err) - 0.5) END) AS huber
FROM e GROUP BY split
