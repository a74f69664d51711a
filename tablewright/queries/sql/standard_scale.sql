-- The property measures, filled with their medians and standardised.
WITH measures AS (
    SELECT appraisal_id, floor_area, lot_area, rooms, age_years, distance_km FROM appraisals
), present AS (
    SELECT appraisal_id, measure, IF(isfinite(stored), stored, NULL) AS x
    FROM (SELECT appraisal_id, COLUMNS(* EXCLUDE appraisal_id)::DOUBLE FROM measures)
    UNPIVOT INCLUDE NULLS (stored FOR measure IN (COLUMNS(* EXCLUDE appraisal_id)))
), filled AS (
    SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY measure)) AS x) FROM present
), scaled AS (
    SELECT
        appraisal_id,
        measure,
        IF(min(x) OVER own < max(x) OVER own, (x - avg(x) OVER own) / stddev_pop(x) OVER own, x * 0)
            AS score
    FROM filled
    WINDOW own AS (PARTITION BY measure)
)
FROM scaled
PIVOT (max(score) FOR measure IN ('floor_area', 'lot_area', 'rooms', 'age_years', 'distance_km'))
