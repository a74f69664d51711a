-- Each application's features for a linear model, fitted on the loans.
WITH stored_cells AS (
    SELECT id, version, column_name, column_type, stored
    FROM (SELECT NULL::BIGINT AS id, NULL::INT AS version, COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id, version))))
    JOIN (DESCRIBE loans) USING (column_name)
    UNION ALL
    SELECT id, version, column_name, column_type, stored
    FROM (
        SELECT application_id AS id, revision AS version, COLUMNS(*)::VARCHAR
        FROM applications
    )
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id, version))))
    JOIN (DESCRIBE applications) USING (column_name)
), cells AS (
    SELECT
        *,
        column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AS is_number,
        IF(is_number AND isfinite(TRY(stored::DOUBLE)), TRY(stored::DOUBLE), NULL) AS number,
        IF(is_number, NULL, stored) AS text,
        number IS NULL AND text IS NULL AS is_missing
    FROM stored_cells
), history AS (
    FROM cells
    WHERE id IS NULL AND column_name IN (
        'amount', 'credit_score', 'debt_ratio', 'months_since_arrears',
        'grade', 'housing', 'purpose', 'broker_code', 'job_title'
    )
), modes AS (
    SELECT column_name, text AS commonest
    FROM history
    WHERE text IS NOT NULL
    GROUP BY column_name, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1
), fitted AS (
    SELECT
        column_name,
        commonest,
        median(number) AS middle,
        count(text) AS n_texts,
        bool_or(is_missing) AS has_gaps,
        count(DISTINCT text) + bool_or(is_missing)::INT > 50 AS is_grouped
    FROM history
    LEFT JOIN modes USING (column_name)
    GROUP BY column_name, commonest
    HAVING NOT bool_and(is_missing)
), frequencies AS (
    SELECT column_name, text AS filled_text, count(*) AS n FROM history GROUP BY ALL
), filled AS (
    SELECT
        *,
        coalesce(number, middle) AS x,
        IF(is_grouped AND 100 * coalesce(n, 0) < n_texts, 'rare_category', filled_text) AS level
    FROM (SELECT *, coalesce(text, commonest) AS filled_text FROM cells NATURAL JOIN fitted)
    LEFT JOIN frequencies USING (column_name, filled_text)
), encodings AS (
    SELECT
        column_name,
        avg(x) AS mean,
        IF(min(x) < max(x), stddev_pop(x), 1) AS deviation,
        list_sort(list(DISTINCT level))[2:] AS levels
    FROM filled
    WHERE id IS NULL
    GROUP BY column_name
)
SELECT DISTINCT id AS application_id, version AS revision, feature, value
FROM filled
JOIN encodings USING (column_name), LATERAL (
    VALUES
        (column_name, (x - mean) / deviation, is_number),
        (column_name || '_was_missing', 1, has_gaps AND is_missing),
        (
            column_name || '_' || level || IF(has_gaps AND level = 'was_missing', '__dup1', ''),
            1,
            list_contains(levels, level)
        )
) AS features (feature, value, is_listed)
WHERE id IS NOT NULL AND is_listed
