-- R² and RMSE of each regression model in the prediction log.
WITH outcomes AS (
    SELECT DISTINCT prediction_id, model, actual_value AS actual, predicted_value AS predicted
    FROM predictions
    WHERE task = 'regression' AND isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    count(*) AS n,
    IF(min(actual) < max(actual), 1 - avg((actual - predicted) ** 2) / var_pop(actual), NULL) AS r2,
    sqrt(avg((actual - predicted) ** 2)) AS rmse
FROM outcomes
GROUP BY model
