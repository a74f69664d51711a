-- The well-supported value of each loan column that points most surely to a default.
WITH stored_cells AS (
    SELECT y, column_name, column_type, stored
    FROM (SELECT defaulted AS y, COLUMNS(*)::VARCHAR FROM loans WHERE defaulted IN (0, 1))
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (y))))
    JOIN (DESCRIBE loans) USING (column_name)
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
    column_name,
    number AS number_value,
    text AS text_value,
    count(*) AS n,
    sum(y) / count(*) AS purity,
    purity >= 0.95 AS flagged
FROM cells
WHERE NOT is_missing AND column_name NOT IN ('loan_id', 'issued_at', 'defaulted')
GROUP BY column_name, number, text
HAVING n >= 100
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY purity DESC, number, text) = 1
