-- MAE, MSE, RMSE and R2 of the stand-in predictions per split.
SELECT split, count(*) AS rows, avg(abs(prediction - label)) AS mae, avg(pow(prediction - label, 2)) AS mse,
       sqrt(avg(pow(prediction - label, 2))) AS rmse,
       CASE WHEN var_pop(label) * count(*) = 0 THEN CASE WHEN sum(pow(prediction - label, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(pow(prediction - label, 2)) / (var_pop(label) * count(*)) END AS r2
FROM {{stand_in_predictions}} p GROUP BY split
