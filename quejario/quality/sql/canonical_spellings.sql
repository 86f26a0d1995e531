WITH counts AS (
    SELECT column_name, spelling, folded(spelling) AS family, count(*) AS row_count
    FROM clean_texts
    WHERE source = 'quejas_raw'
    GROUP BY column_name, spelling
)
SELECT column_name, spelling,
       first(spelling) OVER (w ORDER BY row_count DESC, spelling) AS canonical,
       row_count,
       count(*) OVER w AS variants
FROM counts
WHERE family IS NOT NULL
WINDOW w AS (PARTITION BY column_name, family)
