-- The moments, in UTC, in those columns of the partners' uploads that mostly hold date-times.
WITH lines AS (
    SELECT
        upload_id,
        line_no,
        line_no = min(line_no) OVER (PARTITION BY upload_id) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM (SELECT DISTINCT * FROM partner_upload_lines WHERE line_text <> '')
), headers AS (
    SELECT
        *, row_number() OVER (PARTITION BY upload_id, name ORDER BY field_no) - 1 AS earlier_uses
    FROM (
        SELECT
            upload_id,
            len(fields) AS width,
            unnest(fields) AS name,
            generate_subscripts(fields, 1) AS field_no
        FROM lines
        WHERE is_header
    )
), cells AS (
    SELECT
        upload_id,
        line_no,
        name || coalesce('__dup' || nullif(earlier_uses, 0), '') AS column_name,
        fields[field_no] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')
            AS is_present,
        regexp_extract(
            trim(fields[field_no], ' '),
            '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
            || '(?:Z|(?:(-)|\+)((?:0\d|1[0-3]):[0-5]\d|14:00))?)?$',
            ['day', 'clock', 'seconds', 'sign', 'shift']
        ) AS part
    FROM lines
    JOIN headers USING (upload_id)
    WHERE NOT is_header AND len(fields) <= width
), moments AS (
    SELECT
        *,
        CASE WHEN year(try_cast(part.day AS DATE)) BETWEEN 1678 AND 2261 THEN
            try_cast(part.day AS DATE)
            + coalesce(try_cast(part.clock || part.seconds AS TIME), TIME '00:00')
            - coalesce(try_cast(part.sign || nullif(part.shift, '') AS INTERVAL), INTERVAL 0 DAY)
        END AS moment
    FROM cells
)
SELECT upload_id, line_no, column_name, moment
FROM moments
WINDOW same_column AS (PARTITION BY upload_id, column_name)
QUALIFY count(moment) OVER same_column > 0.8 * count_if(is_present) OVER same_column
