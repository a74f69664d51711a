-- How each loan column would be prepared.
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
), formats (precedence, format, shape) AS (
    VALUES
        (1, 'yyyy-MM-dd', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        (2, 'MM/dd/yyyy', '[0-9]{2}/[0-9]{2}/[0-9]{4}'),
        (3, 'Mon-yyyy', '[A-Za-z]{3}-[0-9]{4}')
), readings AS (
    SELECT
        *,
        try_strptime(trim(stored, ' '), ['%Y-%m-%d', '%m/%d/%Y', '%b-%Y', '%Y'])::DATE AS parsed,
        CASE WHEN regexp_full_match(trim(stored, ' '), shape)
            AND year(parsed) BETWEEN 1678 AND 2261 THEN parsed END AS date_value
    FROM stored_cells, formats
    WHERE column_type = 'VARCHAR'
), dates AS (
    SELECT column_name
    FROM readings
    GROUP BY column_name, format
    HAVING count(date_value) > 0.95 * count(stored)
), typed AS (
    SELECT
        *,
        coalesce(bool_and(regexp_full_match(trim(text, ' '), '[-+]?[0-9]*\.?[0-9]+')) OVER (
            PARTITION BY column_name
        ), column_type <> 'BOOLEAN') AS holds_numbers,
        IF(holds_numbers, coalesce(number, TRY(text::DOUBLE)), NULL) AS value
    FROM cells
    WHERE column_name <> 'defaulted'
), roles AS (
    SELECT
        column_name,
        IF(holds_numbers, count(DISTINCT value), count(DISTINCT text)) + max(is_missing::INT)
            AS n_distinct,
        CASE
            WHEN column_type = 'TIMESTAMP' OR column_name IN (FROM dates) THEN 'date'
            WHEN n_distinct > 0.95 * count(*) AND count(*) FILTER (value <> floor(value)) = 0
                THEN 'identifier'
            WHEN holds_numbers THEN 'numeric'
            WHEN n_distinct > 50 THEN 'high_cardinality'
            ELSE 'low_cardinality'
        END AS role
    FROM typed
    GROUP BY column_name, column_type, holds_numbers
)
SELECT
    column_name,
    role,
    n_distinct,
    least(greatest(
        coalesce(sum(n_distinct) FILTER (role = 'high_cardinality') OVER () // 5, 20), 8
    ), 20)::INT AS hash_width
FROM roles
