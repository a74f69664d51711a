-- The leaderboards with one row per entry and metric.
SELECT run_id, entry_no, model, metric, score
FROM leaderboards
UNPIVOT (score FOR metric IN (accuracy, f1, f1_macro, roc_auc, roc_auc_ovr, r2, rmse))
WHERE isfinite(score)
