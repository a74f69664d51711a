-- Each day's gaps, range and mean of the numbers in the applications.
WITH arrivals AS (
    SELECT DISTINCT ON (application_id, revision)
        submitted_at::DATE AS submitted_on,
        COLUMNS('amount|credit_score|debt_ratio|months_since_arrears|fee_share|prior_fees')::DOUBLE
    FROM applications
    WHERE submitted_at IS NOT NULL
), cells AS (
    SELECT submitted_on, column_name, IF(isfinite(stored), stored, NULL) AS x
    FROM arrivals
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE submitted_on)))
)
SELECT
    submitted_on,
    column_name,
    count(*) AS n_rows,
    n_rows - count(x) AS n_missing,
    n_missing > n_rows / 2 AS high_null,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value
FROM cells
GROUP BY submitted_on, column_name
