-- The F ratio of each numeric case feature across the resolutions.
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
), deviations AS (
    SELECT
        *,
        avg(number) OVER (PARTITION BY column_name) AS mean,
        avg(number) OVER (PARTITION BY column_name, class) AS class_mean
    FROM cells
    WHERE column_name IN ('days_overdue', 'balance', 'contacts', 'promises', 'unpaid_total')
), scores AS (
    SELECT
        column_name AS feature,
        count(number) AS n,
        count(DISTINCT class) FILTER (NOT is_missing)::INT AS n_classes,
        sum((class_mean - mean) ** 2) FILTER (NOT is_missing) / nullif(n_classes - 1, 0)
            / (nullif(sum((number - class_mean) ** 2), 0) / (n - n_classes)) AS f_statistic
    FROM deviations
    GROUP BY column_name
)
SELECT *, row_number() OVER (ORDER BY f_statistic DESC NULLS LAST, feature)::INT AS feature_rank
FROM scores
