-- The cells of the sales table, filled, marked and without leaks.
WITH stored_cells AS (
    SELECT id, y, column_name, column_type, stored
    FROM (
        SELECT appraisal_id AS id, sale_price AS y, COLUMNS(*)::VARCHAR
        FROM appraisals WHERE isfinite(sale_price)
    )
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id, y))))
    JOIN (DESCRIBE appraisals) USING (column_name)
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
), filled AS (
    SELECT *, coalesce(number, median(number) OVER (PARTITION BY column_name)) AS x
    FROM cells
    LEFT JOIN modes USING (column_name)
), kept AS (
    SELECT column_name, bool_or(is_missing) AS has_gaps
    FROM filled
    WHERE column_name NOT IN ('appraisal_id', 'parcel_ref', 'deed_no', 'sold_at')
    GROUP BY column_name
    HAVING column_name = 'sale_price'
        OR NOT bool_and(is_missing) AND coalesce(nullif(corr(x, y), 'nan') ** 2, 0) <= 0.95
)
SELECT id AS appraisal_id, column_name, x AS number_value, coalesce(text, commonest) AS text_value
FROM filled
JOIN kept USING (column_name)
UNION ALL
SELECT id, column_name || '_was_missing', is_missing::DOUBLE, NULL
FROM filled
JOIN kept USING (column_name)
WHERE has_gaps
