-- The collection cases with their gaps filled and marked.
WITH cases AS (
    SELECT * REPLACE (IF(isfinite(balance), balance, NULL) AS balance) FROM dunning_cases
)
SELECT
    case_id,
    coalesce(days_overdue, median(days_overdue) OVER ()) AS days_overdue,
    coalesce(balance, median(balance) OVER ()) AS balance,
    coalesce(promises, median(promises) OVER ()) AS promises,
    coalesce(
        channel,
        (SELECT channel FROM cases GROUP BY ALL ORDER BY count(channel) DESC, 1 LIMIT 1),
        'missing_category'
    ) AS channel,
    coalesce(
        agent_code,
        (SELECT agent_code FROM cases GROUP BY ALL ORDER BY count(agent_code) DESC, 1 LIMIT 1),
        'missing_category'
    ) AS agent_code,
    (cases.days_overdue IS NULL)::INT AS days_overdue_was_missing,
    (cases.balance IS NULL)::INT AS balance_was_missing,
    (cases.promises IS NULL)::INT AS promises_was_missing,
    (cases.channel IS NULL)::INT AS channel_was_missing,
    (cases.agent_code IS NULL)::INT AS agent_code_was_missing
FROM cases
