-- The role and fill of each sales column, and its R² with the price.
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
), measured AS (
    SELECT
        column_name,
        column_type,
        is_number,
        commonest,
        count(*) FILTER (is_missing) AS n_missing,
        median(number) AS middle,
        nullif(corr(x, y), 'nan') ** 2 AS explained,
        count(DISTINCT number) + count(DISTINCT text) > 0.95 * count(*) AND (
            NOT is_number OR abs(skewness(centred)) < 2 AND avg((number % 1 <> 0)::INT) <= 0.01
        ) AS is_identifier
    FROM (SELECT *, number - avg(number) OVER (PARTITION BY column_name) AS centred FROM filled)
    WHERE column_name <> 'sale_price'
    GROUP BY column_name, column_type, is_number, commonest
)
SELECT
    column_name,
    CASE
        WHEN column_type = 'TIMESTAMP' THEN 'date'
        WHEN is_identifier THEN 'identifier'
        WHEN explained > 0.95 THEN 'leak'
        WHEN is_number THEN 'numeric'
        ELSE 'categorical'
    END AS role,
    n_missing,
    IF(role NOT IN ('date', 'identifier') AND n_missing > 0, middle, NULL) AS fill_number,
    IF(role NOT IN ('date', 'identifier') AND n_missing > 0, commonest, NULL) AS fill_text,
    IF(role NOT IN ('date', 'identifier'), explained, NULL) AS r2
FROM measured
