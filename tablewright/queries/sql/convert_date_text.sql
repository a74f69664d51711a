-- Each loan's dates, read in the prevailing format of their column.
WITH stored_cells AS (
    SELECT id, column_name, column_type, stored
    FROM (SELECT loan_id AS id, COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    JOIN (DESCRIBE loans) USING (column_name)
), formats (precedence, format, shape) AS (
    VALUES
        (1, 'yyyy-MM-dd', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        (2, 'MM/dd/yyyy', '[0-9]{2}/[0-9]{2}/[0-9]{4}'),
        (3, 'Mon-yyyy', '[A-Za-z]{3}-[0-9]{4}'),
        (4, 'yyyy', '[0-9]{4}')
), readings AS (
    SELECT
        *,
        try_strptime(trim(stored, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%b-%Y', '%Y'])::DATE AS parsed,
        CASE WHEN regexp_full_match(trim(stored, ' '), shape)
            AND year(parsed) BETWEEN 1678 AND 2261 THEN parsed END AS date_value
    FROM stored_cells, formats
    WHERE column_type = 'VARCHAR'
), converted AS (
    SELECT column_name, format
    FROM readings
    GROUP BY ALL
    HAVING count(date_value) > 0.8 * count(stored)
)
SELECT DISTINCT id AS loan_id, column_name, date_value
FROM readings
JOIN converted USING (column_name, format)
