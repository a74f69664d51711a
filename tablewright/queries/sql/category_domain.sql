-- Every value of every text or boolean loan column.
WITH stored_cells AS (
    SELECT column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE loans) USING (column_name)
)
SELECT column_name, stored AS value, count(*) AS n, n / (SELECT count(*) FROM loans) AS share
FROM stored_cells
WHERE column_type IN ('VARCHAR', 'BOOLEAN')
GROUP BY column_name, stored
