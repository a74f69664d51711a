-- The usual scores of each binary classifier in the prediction log.
WITH outcomes AS (
    SELECT DISTINCT
        prediction_id,
        model,
        actual_class AS actual,
        predicted_class AS predicted,
        probabilities[2] AS chance,
        IF(isfinite(chance) AND chance BETWEEN 0 AND 1, chance, NULL) AS score
    FROM predictions
    WHERE task = 'binary' AND actual_class IN (0, 1) AND predicted_class IN (0, 1)
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mean_rank,
        IF(actual = 1, score, NULL) AS positive,
        IF(actual = 0, score, NULL) AS negative
    FROM outcomes
)
SELECT
    model,
    count(*) AS n,
    avg((actual = predicted)::INT) AS accuracy,
    sum(actual * predicted) / greatest(sum(predicted), 1) AS precision_score,
    sum(actual * predicted) / greatest(sum(actual), 1) AS recall_score,
    2 * sum(actual * predicted) / greatest(sum(actual + predicted), 1) AS f1,
    count(score) AS n_scored,
    (avg(mean_rank) FILTER (positive IS NOT NULL) - (count(positive) + 1) / 2)
        / nullif(count(negative), 0) AS roc_auc,
    avg(-ln(greatest(coalesce(positive, 1 - negative), 1e-15))) FILTER (score IS NOT NULL)
        AS log_loss
FROM ranked
GROUP BY model
