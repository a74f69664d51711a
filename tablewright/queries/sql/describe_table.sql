-- Gaps, distinct values and range of each loan column.
WITH stored_cells AS (
    SELECT column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE loans) USING (column_name)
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
    column_name,
    IF(is_number, 'numerical', 'categorical') AS kind,
    count(*) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    n_missing / n_rows AS missing_share,
    count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
    n_distinct / n_rows AS uniqueness,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY column_name, is_number
