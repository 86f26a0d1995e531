WITH rewritten AS (
    SELECT fecha_ingreso AS field,
           regexp_extract(field, '^(.*)[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$', 1)
               AS untimed,
           if(field LIKE '%-%', NULL, array_to_string(list_reverse(split(field, '/')), '-'))
               AS reversed,
           if(field LIKE '%-%', NULL, replace(field, '/', '-')) AS dashed
    FROM quejas_raw
    WHERE NOT is_missing(fecha_ingreso)
), readings AS (
    SELECT CASE WHEN as_day(field) IS NOT NULL THEN 'iso'
                WHEN as_day(untimed) IS NOT NULL THEN 'iso_time'
                WHEN as_day(reversed) IS NOT NULL THEN 'day_first'
                WHEN as_day(dashed) IS NOT NULL THEN 'year_first'
                ELSE 'none' END AS layout,
           coalesce(as_day(field), as_day(untimed), as_day(reversed), as_day(dashed)) AS named
    FROM rewritten
)
SELECT layout, count(*) AS records, min(named) AS first_day, max(named) AS last_day
FROM readings
GROUP BY layout
