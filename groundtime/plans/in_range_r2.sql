-- R2 over test rows whose label is below the largest prediction.
WITH p AS (SELECT * FROM {{stand_in_predictions}} x WHERE split = 'test'),
k AS (SELECT * FROM p WHERE label < (SELECT max(prediction) FROM p))
SELECT count(*) AS rows,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN var_pop(label) * count(*) = 0 THEN CASE WHEN sum(pow(prediction - label, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(pow(prediction - label, 2)) / (var_pop(label) * count(*)) END AS r2
FROM k
