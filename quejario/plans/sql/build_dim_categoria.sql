SELECT row_number() OVER (ORDER BY min(pos)) AS categoria_id, giro, sector
FROM clean_raw
GROUP BY giro, sector
