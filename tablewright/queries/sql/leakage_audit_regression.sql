-- How far each mean-filled number alone determines the sale price.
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
), filled AS (
    SELECT *, coalesce(number, avg(number) OVER (PARTITION BY column_name)) AS x
    FROM cells
    WHERE is_number AND column_name NOT IN ('appraisal_id', 'sale_price')
)
SELECT
    column_name,
    count(*) FILTER (is_missing) AS n_filled,
    IF(min(number) < max(number) AND min(y) < max(y), corr(x, y) ** 2, NULL) AS r2,
    coalesce(r2 > 0.95, false) AS flagged
FROM filled
GROUP BY column_name
