-- Signs that the values of a loan column are stored in the wrong form.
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
), evidence AS (
    SELECT
        column_name,
        count_if(regexp_matches(text, '[,%$€]')) / count(*) AS symbols,
        count_if(regexp_matches(text, '^ *[-+]?[0-9]*\.?[0-9]+ *[A-Za-z]')) / count(*) AS units,
        count_if(regexp_full_match(
            regexp_replace(trim(translate(text, ',%', ''), ' '), '\.', ''), '[0-9]+'
        )) / count(*) AS digits,
        count_if(ends_with(text, '%')) / count(*) AS percents,
        count_if(regexp_matches(text, '[$€]')) / count(*) AS money,
        count_if(regexp_full_match(trim(text, ' '), '[-+]?[0-9]*\.?[0-9]+')) / count(*) AS numbers,
        count(text) / count(*) AS texts,
        max(number) AS largest,
        avg(number) AS mean
    FROM cells
    WHERE column_name <> 'defaulted'
    GROUP BY column_name
)
SELECT column_name, issue, share
FROM evidence, LATERAL (
    VALUES
        ('symbols', symbols, symbols > 0.1),
        ('units', units, units > 0.1),
        ('numeric_text', digits, digits > 0.9),
        ('percent', percents, percents > 0.5),
        ('currency', money, money > 0.5),
        ('mixed', numbers, numbers > 0 AND numbers < texts),
        ('scale_0_100', NULL, largest > 10 AND mean < 1),
        ('scale_0_1', NULL, largest <= 1 AND mean < 0.1)
) AS issues (issue, share, is_found)
WHERE is_found
