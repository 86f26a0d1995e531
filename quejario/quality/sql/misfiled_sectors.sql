SELECT giro, sector,
       first(nullif(sector, '')) OVER (
           PARTITION BY giro ORDER BY coalesce(sector, '') = '', count(*) DESC, sector
       ) AS usual_sector,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY giro) AS share
FROM clean_raw
WHERE giro <> ''
GROUP BY giro, sector
QUALIFY usual_sector IS NOT NULL AND sector IS DISTINCT FROM usual_sector
