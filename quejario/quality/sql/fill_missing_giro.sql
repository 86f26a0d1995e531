WITH usual AS (
    SELECT razon_social, giro, count(*) AS support,
           CAST(sum(count(*)) OVER (PARTITION BY razon_social) AS BIGINT) AS donors
    FROM clean_raw
    WHERE giro <> '' AND razon_social <> ''
    GROUP BY razon_social, giro
    QUALIFY row_number() OVER (PARTITION BY razon_social ORDER BY count(*) DESC, giro) = 1
)
SELECT pos, razon_social, u.giro AS filled_giro,
       coalesce(support, 0) AS support, coalesce(donors, 0) AS donors
FROM clean_raw c
LEFT JOIN usual u USING (razon_social)
WHERE coalesce(c.giro, '') = ''
