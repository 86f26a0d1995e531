WITH loaded AS (
    SELECT proveedor_id AS dim_proveedor, ubicacion_id AS dim_ubicacion,
           categoria_id AS dim_categoria, motivo_id AS dim_motivo
    FROM numbered_rows
    WHERE source = 'quejas_next'
)
SELECT table_name, count(DISTINCT id) AS row_count, count(id) AS matched_facts,
       CAST(coalesce(sum(id), 0) AS BIGINT) AS id_sum
FROM unnest(['dim_proveedor', 'dim_ubicacion', 'dim_categoria', 'dim_motivo']) listed(table_name)
LEFT JOIN (FROM loaded UNPIVOT (id FOR table_name IN (COLUMNS(*)))) USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'fact_quejas', count(*), NULL, NULL FROM loaded
