WITH lost AS (
    SELECT pos, r.fecha_ingreso AS raw_text, stripped(r.fecha_ingreso) AS bare
    FROM clean_raw c JOIN quejas_raw r USING (pos)
    WHERE c.fecha_ingreso IS NULL
), rewritten AS (
    SELECT *,
           regexp_extract(bare, '^(.*)[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$', 1) AS untimed,
           if(bare LIKE '%-%', NULL, array_to_string(list_reverse(split(bare, '/')), '-'))
               AS reversed,
           if(bare LIKE '%-%', NULL, replace(bare, '/', '-')) AS dashed
    FROM lost
)
SELECT pos, raw_text,
       CASE WHEN as_day(bare) IS NOT NULL THEN 'iso'
            WHEN as_day(untimed) IS NOT NULL THEN 'iso_time'
            WHEN as_day(reversed) IS NOT NULL THEN 'day_first'
            WHEN as_day(dashed) IS NOT NULL THEN 'year_first'
            ELSE 'none' END AS layout,
       coalesce(as_day(bare), as_day(untimed), as_day(reversed), as_day(dashed)) AS recovered
FROM rewritten
