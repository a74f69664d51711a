-- Every check that fires on a column of the collection cases.
WITH stored_cells AS (
    SELECT class, column_name, column_type, stored
    FROM (
        SELECT resolution AS class, COLUMNS(*)::VARCHAR
        FROM dunning_cases WHERE resolution IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (class))))
    JOIN (DESCRIBE dunning_cases) USING (column_name)
), cells AS (
    SELECT
        *,
        column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_number,
        IF(is_number AND isfinite(TRY(stored::DOUBLE)), TRY(stored::DOUBLE), NULL) AS number,
        IF(is_number, NULL, stored) AS text,
        number IS NULL AND text IS NULL AS is_missing
    FROM stored_cells
), pairs AS (
    SELECT
        column_name,
        column_type,
        number,
        text,
        class,
        count(*) AS n,
        sum(n) OVER (PARTITION BY column_name, number, text) AS n_value,
        sum(n) OVER (PARTITION BY column_name, class) AS n_class,
        sum(n) OVER (PARTITION BY column_name) AS n_rows
    FROM cells
    WHERE column_name NOT IN ('case_id', 'loan_id', 'resolution')
    GROUP BY column_name, column_type, number, text, class
)
SELECT column_name, 'purity' AS check_name, n / n_value AS score, class AS class_name
FROM pairs
WHERE n_value >= 100 AND score >= 0.95 AND (number IS NOT NULL OR text IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY score DESC, class) = 1
UNION ALL
SELECT
    column_name,
    'mutual_info',
    sum(n / n_rows * ln(n * n_rows / (n_value * n_class))) AS nats,
    NULL
FROM pairs
GROUP BY column_name
HAVING count(text) > 0 AND nats > 0.1
UNION ALL
SELECT DISTINCT column_name, 'name', NULL, NULL
FROM pairs
WHERE regexp_matches(lower(column_name), 'status|outcome|label|final|result|decision|paid|closed')
