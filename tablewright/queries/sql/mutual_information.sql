-- How many nats each categorical loan column tells about defaults.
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
), pairs AS (
    SELECT
        column_name,
        column_type,
        number,
        text,
        y,
        count(*) AS n,
        sum(n) OVER (PARTITION BY column_name, number, text) AS n_value,
        sum(n) OVER (PARTITION BY column_name, y) AS n_class,
        sum(n) OVER (PARTITION BY column_name) AS n_rows
    FROM cells
    WHERE column_type IN ('VARCHAR', 'BOOLEAN')
    GROUP BY column_name, column_type, number, text, y
), measured AS (
    SELECT
        column_name,
        count(DISTINCT text) + max((text IS NULL)::INT) AS n_categories,
        sum(n / n_rows * ln(n * n_rows / (n_value * n_class))) AS nats
    FROM pairs
    GROUP BY column_name
    HAVING count(text) > 0
)
SELECT column_name, n_categories, IF(nats < 1e-12, 0, nats) AS mutual_info, nats > 0.1 AS flagged
FROM measured
