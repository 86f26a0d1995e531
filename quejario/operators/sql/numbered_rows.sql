-- The clean rows of each extract, with the ids that a full load of that extract gives them.
WITH seen AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at, notas),
           min(pos) OVER (PARTITION BY source, razon_social, nombre_comercial) AS supplier_pos,
           min(pos) OVER (PARTITION BY source, estado, area_responsable) AS location_pos,
           min(pos) OVER (PARTITION BY source, giro, sector) AS category_pos,
           min(pos) OVER (PARTITION BY source, motivo_reclamacion) AS reason_pos
    FROM all_clean_rows
    WHERE source <> 'quejas_feed'
)
SELECT * EXCLUDE (supplier_pos, location_pos, category_pos, reason_pos),
       dense_rank() OVER (PARTITION BY source ORDER BY supplier_pos) AS proveedor_id,
       dense_rank() OVER (PARTITION BY source ORDER BY location_pos) AS ubicacion_id,
       dense_rank() OVER (PARTITION BY source ORDER BY category_pos) AS categoria_id,
       dense_rank() OVER (PARTITION BY source ORDER BY reason_pos) AS motivo_id
FROM seen
