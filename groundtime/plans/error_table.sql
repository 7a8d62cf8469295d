-- Per-row errors of the stand-in predictions on the test stays.
SELECT unnamed_0_2, label AS true_value, prediction AS predicted_value, abs(prediction - label) AS absolute_error,
       pow(prediction - label, 2) AS squared_error
FROM {{stand_in_predictions}} p WHERE split = 'test'
