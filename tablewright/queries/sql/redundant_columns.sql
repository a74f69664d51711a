-- Bureau attributes that are constant, or equal in every row to an earlier one.
WITH stored_cells AS (
    SELECT id, column_name, column_type, stored
    FROM (SELECT file_id AS id, COLUMNS(*)::VARCHAR FROM credit_files)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN (DESCRIBE credit_files) USING (column_name)
), cells AS (
    SELECT
        *,
        column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_number,
        IF(is_number AND isfinite(TRY(stored::DOUBLE)), TRY(stored::DOUBLE), NULL) AS number,
        IF(is_number, NULL, stored) AS text,
        number IS NULL AND text IS NULL AS is_missing
    FROM stored_cells
), contents AS (
    SELECT
        column_name AS feature,
        count(DISTINCT number) + max(is_missing::INT) <= 1 AS is_constant,
        list(number ORDER BY id) AS content
    FROM cells
    WHERE column_name LIKE 'x%'
    GROUP BY column_name
)
SELECT
    feature,
    CASE WHEN is_constant THEN 'constant' WHEN earliest < feature THEN 'duplicate' ELSE 'keep' END
        AS verdict,
    IF(verdict = 'duplicate', earliest, NULL) AS duplicate_of
FROM (SELECT *, min(feature) OVER (PARTITION BY content) AS earliest FROM contents)
