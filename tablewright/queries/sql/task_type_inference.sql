-- The task that each column would pose as a target.
WITH stored_cells AS (
    SELECT 'dunning_cases' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dunning_cases)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE dunning_cases) USING (column_name)
    UNION ALL
    SELECT 'credit_files' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_files)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE credit_files) USING (column_name)
), cells AS (
    SELECT
        *,
        column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_number,
        IF(is_number AND isfinite(TRY(stored::DOUBLE)), TRY(stored::DOUBLE), NULL) AS number,
        IF(is_number, NULL, stored) AS text,
        number IS NULL AND text IS NULL AS is_missing
    FROM stored_cells
)
SELECT
    table_name,
    column_name,
    count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
    IF(is_number AND n_distinct > 10, 'regression', 'classification') AS task,
    IF(n_distinct <= 10 AND column_type <> 'DOUBLE', 'classification', 'regression')
        AS inspector_task
FROM cells
GROUP BY table_name, column_name, column_type, is_number
