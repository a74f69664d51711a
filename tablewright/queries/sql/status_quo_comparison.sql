-- Each model's accuracy or R² against the rule in use today.
WITH outcomes AS (
    SELECT DISTINCT
        prediction_id,
        task,
        data_split,
        model,
        IF(task = 'regression', actual_value, actual_class) AS actual,
        IF(task = 'regression', predicted_value, predicted_class) AS predicted
    FROM predictions
    WHERE data_split IN ('train', 'validation') AND task IN ('binary', 'multiclass', 'regression')
), scores AS (
    SELECT
        task,
        data_split,
        model,
        count(*) AS n,
        CASE
            WHEN task <> 'regression' THEN avg((actual = predicted)::INT)
            WHEN min(actual) < max(actual) THEN 1 - avg((actual - predicted) ** 2) / var_pop(actual)
        END AS score
    FROM outcomes
    WHERE isfinite(actual) AND isfinite(predicted)
    GROUP BY task, data_split, model
)
SELECT models.*, today.score AS status_quo_score, models.score - today.score AS gain
FROM (FROM scores WHERE model <> 'status_quo') AS models
LEFT JOIN (FROM scores WHERE model = 'status_quo') AS today USING (task, data_split)
