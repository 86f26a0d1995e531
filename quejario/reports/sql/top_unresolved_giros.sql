SELECT giro, count(*) AS total_quejas
FROM wh_fact_quejas JOIN wh_dim_categoria USING (categoria_id)
WHERE estado_procesal = 'No Conciliada'
GROUP BY giro
ORDER BY total_quejas DESC, giro NULLS LAST
LIMIT 10
