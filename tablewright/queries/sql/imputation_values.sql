-- The median or commonest value of every loan feature that has gaps.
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
), modes AS (
    SELECT column_name, text AS commonest
    FROM cells
    WHERE text IS NOT NULL
    GROUP BY column_name, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1
)
SELECT
    column_name,
    count(*) FILTER (is_missing) AS n_missing,
    median(number) AS fill_number,
    IF(is_number, NULL, coalesce(commonest, 'missing_category')) AS fill_text
FROM cells
LEFT JOIN modes USING (column_name)
WHERE column_name NOT IN ('loan_id', 'borrower_ref', 'issued_at', 'defaulted')
GROUP BY column_name, is_number, commonest
HAVING n_missing > 0
