-- How well each text column alone predicts the resolution of a case.
WITH stored_cells AS (
    SELECT class, column_name, column_type, stored
    FROM (
        SELECT resolution AS class, COLUMNS(*)::VARCHAR
        FROM dunning_cases WHERE resolution IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (class))))
    JOIN (DESCRIBE dunning_cases) USING (column_name)
), counts AS (
    SELECT column_name, stored, class, count(*) AS n
    FROM stored_cells
    WHERE column_type = 'VARCHAR' AND column_name <> 'resolution'
    GROUP BY ALL
), classes AS (
    SELECT DISTINCT class FROM counts
), rules AS (
    SELECT column_name, first, second, sum(n_right) AS n_right
    FROM (
        SELECT column_name, stored, a.class AS first, b.class AS second, max(n) AS n_right
        FROM counts, classes AS a, classes AS b
        WHERE counts.class IN (a.class, b.class)
        GROUP BY ALL
    )
    GROUP BY ALL
), lookups AS (
    SELECT column_name, sum(n_commonest) AS n_looked_up, sum(n_value) AS n_rows
    FROM (
        SELECT column_name, stored, max(n) AS n_commonest, sum(n) AS n_value
        FROM counts
        GROUP BY ALL
    )
    GROUP BY column_name
    HAVING count(stored) > 0
)
SELECT
    column_name,
    max(n_right) FILTER (first = second) / n_rows AS base_accuracy,
    max(n_right) / n_rows AS stump_accuracy,
    n_looked_up / n_rows AS lookup_accuracy,
    stump_accuracy >= 0.99 AS flagged
FROM rules
JOIN lookups USING (column_name)
GROUP BY column_name, n_rows, n_looked_up
