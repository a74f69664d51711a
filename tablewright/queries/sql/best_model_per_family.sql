-- The best entry of each family in every search, each by its own first metric.
WITH scores AS (
    SELECT
        run_id,
        entry_no,
        metric,
        score,
        list_position(
            CASE task
                WHEN 'regression' THEN ['r2']
                ELSE ['roc_auc_ovr', 'roc_auc', 'f1_macro', 'f1', 'accuracy']
            END,
            metric
        ) AS precedence
    FROM leaderboards
    UNPIVOT (score FOR metric IN (accuracy, f1, f1_macro, roc_auc, roc_auc_ovr, r2))
    WHERE isfinite(score) AND precedence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_no ORDER BY precedence) = 1
)
SELECT run_id, task, split_part(model, '_', 1) AS family, entry_no, model, metric, score
FROM leaderboards
LEFT JOIN scores USING (run_id, entry_no)
QUALIFY row_number() OVER (
    PARTITION BY run_id, task, family ORDER BY score DESC NULLS LAST, entry_no
) = 1
