-- The winner of every search, by the first metric that any of its entries has.
WITH scores AS (
    SELECT
        run_id,
        entry_no,
        metric,
        score,
        list_position(
            CASE task
                WHEN 'regression' THEN ['r2']
                ELSE ['roc_auc', 'roc_auc_ovr', 'f1', 'f1_macro', 'accuracy']
            END,
            metric
        ) AS precedence
    FROM leaderboards
    UNPIVOT (score FOR metric IN (accuracy, f1, f1_macro, roc_auc, roc_auc_ovr, r2))
    WHERE isfinite(score) AND precedence IS NOT NULL
)
SELECT run_id, task, entry_no, model, best_params, metric, score
FROM leaderboards
LEFT JOIN scores USING (run_id, entry_no)
QUALIFY row_number() OVER (
    PARTITION BY run_id, task ORDER BY precedence NULLS LAST, score DESC, entry_no
) = 1
