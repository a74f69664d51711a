-- Each loan's percentages, money and quantities as numbers, all or nothing per column.
WITH stored_cells AS (
    SELECT id, column_name, column_type, stored
    FROM (SELECT loan_id AS id, COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN (DESCRIBE loans) USING (column_name)
), readings AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(trim(stored, ' '), '([0-9]),([0-9])', '\1\2', 'g'),
            '([0-9]),([0-9])', '\1\2', 'g'
        ) AS bare,
        coalesce(
            TRY(regexp_extract(bare, '^([-+]?[0-9]*\.?[0-9]+) *%$', 1)::DOUBLE) / 100,
            TRY(regexp_extract(bare, '^[$€] *([-+]?[0-9]*\.?[0-9]+)', 1)::DOUBLE),
            TRY(regexp_extract(bare, '^([-+]?[0-9]*\.?[0-9]+) *[A-Za-z]', 1)::DOUBLE),
            TRY(regexp_extract(bare, '^([-+]?[0-9]*\.?[0-9]+)$', 1)::DOUBLE)
        ) AS value
    FROM stored_cells
    WHERE column_type = 'VARCHAR'
)
SELECT DISTINCT id AS loan_id, column_name, value
FROM readings
WHERE column_name IN (
    SELECT column_name FROM readings GROUP BY ALL HAVING count(value) = greatest(count(stored), 1)
)
