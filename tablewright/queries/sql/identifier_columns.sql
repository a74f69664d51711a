-- Which columns are keys, by the rule of a diagnosis and by that of a preparation.
WITH stored_cells AS (
    SELECT 'loans' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE loans) USING (column_name)
    UNION ALL
    SELECT 'appraisals' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM appraisals)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE appraisals) USING (column_name)
    UNION ALL
    SELECT 'dunning_cases' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dunning_cases)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE dunning_cases) USING (column_name)
), cells AS (
    SELECT
        *,
        column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_number,
        IF(is_number AND isfinite(TRY(stored::DOUBLE)), TRY(stored::DOUBLE), NULL) AS number,
        IF(is_number, NULL, stored) AS text,
        number IS NULL AND text IS NULL AS is_missing
    FROM stored_cells
), measured AS (
    SELECT
        table_name,
        column_name,
        is_number,
        count(*) AS n,
        count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
        max(is_missing::INT) AS has_gaps,
        coalesce(avg((number <> floor(number))::INT), 0) AS fractional,
        IF(min(number) < max(number), skewness(centred), NULL) AS skew
    FROM (
        SELECT *, number - avg(number) OVER (PARTITION BY table_name, column_name) AS centred
        FROM cells
    )
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    n_distinct / n AS uniqueness,
    coalesce(uniqueness > 0.95 AND (NOT is_number OR fractional <= 0.01 AND abs(skew) < 2), false)
        AS profiler_id,
    (n_distinct + has_gaps) / n > 0.95 AND fractional = 0 AS preprocessor_id
FROM measured
