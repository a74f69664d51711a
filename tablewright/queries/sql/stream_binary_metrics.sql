-- Each binary classifier's confusion counts for each day.
SELECT
    model,
    scored_at::DATE AS scored_on,
    count(*) FILTER (actual_class = 1 AND predicted_class = 1) AS tp,
    count(*) FILTER (actual_class = 0 AND predicted_class = 1) AS fp,
    count(*) FILTER (actual_class = 1 AND predicted_class = 0) AS fn,
    count(*) FILTER (actual_class = 0 AND predicted_class = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT DISTINCT ON (prediction_id) * FROM predictions)
WHERE task = 'binary' AND scored_at IS NOT NULL
    AND actual_class IN (0, 1) AND predicted_class IN (0, 1)
GROUP BY model, scored_on
