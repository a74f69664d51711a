-- Macro averages and one-against-rest ROC AUC of each multiclass model in the log.
WITH outcomes AS (
    SELECT DISTINCT prediction_id, model, actual_class, predicted_class, probabilities
    FROM predictions
    WHERE task = 'multiclass' AND actual_class IS NOT NULL AND predicted_class IS NOT NULL
), classes AS (
    SELECT model, actual_class AS class FROM outcomes
    UNION
    SELECT model, predicted_class FROM outcomes
), against_rest AS (
    SELECT
        model,
        class,
        (actual_class = class)::INT AS actual,
        (predicted_class = class)::INT AS predicted,
        IF(class >= 0, probabilities[class + 1], NULL) AS chance,
        IF(isfinite(chance) AND chance BETWEEN 0 AND 1, chance, NULL) AS score
    FROM outcomes
    JOIN classes USING (model)
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model, class ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY model, class, score) - 1) / 2 AS mean_rank,
        IF(actual = 1, score, NULL) AS positive,
        IF(actual = 0, score, NULL) AS negative
    FROM against_rest
), per_class AS (
    SELECT
        model,
        sum(actual * predicted) AS n_right,
        sum(actual) AS n_actual,
        sum(predicted) AS n_predicted,
        (avg(mean_rank) FILTER (positive IS NOT NULL) - (count(positive) + 1) / 2)
            / nullif(count(negative), 0) AS roc_auc
    FROM ranked
    GROUP BY model, class
)
SELECT
    model,
    sum(n_actual)::BIGINT AS n,
    sum(n_right) / n AS accuracy,
    avg(n_right / greatest(n_predicted, 1)) AS precision_macro,
    avg(n_right / greatest(n_actual, 1)) AS recall_macro,
    avg(2 * n_right / (n_actual + n_predicted)) AS f1_macro,
    avg(roc_auc) AS roc_auc_ovr
FROM per_class
GROUP BY model
