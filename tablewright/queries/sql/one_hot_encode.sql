-- The ones in the one-hot matrix of the loans' low-cardinality columns.
WITH stored_cells AS (
    SELECT id, column_name, column_type, stored
    FROM (SELECT loan_id AS id, COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN (DESCRIBE loans) USING (column_name)
), encoded AS (
    SELECT id, column_name, coalesce(stored, 'missing_category') AS level
    FROM stored_cells
    WHERE column_type IN ('VARCHAR', 'BOOLEAN') AND column_name IN (
        SELECT column_name FROM stored_cells GROUP BY ALL HAVING count(DISTINCT stored) <= 50
    )
), kept AS (
    SELECT column_name, level
    FROM encoded
    GROUP BY column_name, level
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY level) > 1
), features AS (
    SELECT *, row_number() OVER (ORDER BY column_name, level)::INT - 1 AS feature_index FROM kept
)
SELECT DISTINCT id AS loan_id, column_name, level, feature_index
FROM encoded
JOIN features USING (column_name, level)
