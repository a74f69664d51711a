-- Pearson's r of each pair of columns, over the rows where both are present.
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
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.number + b.number) AS n,
    nullif(corr(a.number, b.number), 'nan') AS r
FROM cells AS a
JOIN cells AS b ON a.id = b.id AND a.column_name < b.column_name
WHERE 'file_id' NOT IN (a.column_name, b.column_name)
GROUP BY ALL
