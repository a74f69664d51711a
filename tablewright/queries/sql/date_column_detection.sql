-- The date format that most values of each text column fit.
WITH stored_cells AS (
    SELECT 'loans' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE loans) USING (column_name)
    UNION ALL
    SELECT 'dunning_cases' AS table_name, column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dunning_cases)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE dunning_cases) USING (column_name)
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
), fits AS (
    SELECT
        table_name, column_name, precedence, format, count(stored) AS n, count(date_value) AS hits
    FROM readings
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    IF(hits > 0, format, NULL) AS best_format,
    n AS n_present,
    IF(n > 0, hits / n, 0) AS share,
    share > 0.8 AS convertible,
    share > 0.95 AS is_date
FROM fits
QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY hits DESC, precedence) = 1
