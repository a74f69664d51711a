-- Skewness, excess kurtosis and the Jarque-Bera test of each bureau attribute.
WITH stored_cells AS (
    SELECT column_name, column_type, stored
    FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_files)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE credit_files) USING (column_name)
), cells AS (
    SELECT
        *,
        column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_number,
        IF(is_number AND isfinite(TRY(stored::DOUBLE)), TRY(stored::DOUBLE), NULL) AS number,
        IF(is_number, NULL, stored) AS text,
        number IS NULL AND text IS NULL AS is_missing
    FROM stored_cells
), moments AS (
    SELECT
        column_name,
        count(number) AS n,
        n > 2 AND min(number) < max(number) AS is_defined,
        IF(is_defined, avg(centred ** 3) / avg(centred ** 2) ** 1.5, NULL) AS g,
        IF(is_defined, avg(centred ** 4) / avg(centred ** 2) ** 2 - 3, NULL) AS kurtosis
    FROM (SELECT *, number - avg(number) OVER (PARTITION BY column_name) AS centred FROM cells)
    WHERE column_name LIKE 'x%'
    GROUP BY column_name
)
SELECT
    column_name,
    n,
    g * sqrt(n * (n - 1)) / (n - 2) AS skewness,
    kurtosis,
    n / 6 * (g * g + kurtosis * kurtosis / 4) AS jarque_bera,
    IF(exp(-jarque_bera / 2) < 1e-12, 0, exp(-jarque_bera / 2)) AS p_value,
    coalesce(p_value > 0.05, false) AS is_normal
FROM moments
