-- Each loan's tenures as numbers.
WITH stored_cells AS (
    SELECT id, column_name, column_type, stored
    FROM (SELECT loan_id AS id, COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN (DESCRIBE loans) USING (column_name)
), repaired AS (
    SELECT column_name
    FROM stored_cells
    WHERE column_type = 'VARCHAR'
    GROUP BY column_name
    HAVING count_if(contains(stored, 'year')) > count(*) / 2
        OR count_if(regexp_matches(stored, '[<>]|[0-9]+ *\+ *[a-zA-Z]')) > count(stored) / 2
)
SELECT DISTINCT
    id AS loan_id,
    column_name,
    CASE
        WHEN contains(stored, 'n/a') THEN NULL
        WHEN contains(stored, '<') THEN 0.5
        ELSE TRY(regexp_extract(stored, '[0-9]+\.?[0-9]*')::DOUBLE)
    END AS value
FROM stored_cells
JOIN repaired USING (column_name)
