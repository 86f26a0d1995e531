WITH members AS (
    SELECT 'dim_proveedor' AS dimension, proveedor_id AS id FROM wh_dim_proveedor
    UNION ALL SELECT 'dim_ubicacion', ubicacion_id FROM wh_dim_ubicacion
    UNION ALL SELECT 'dim_categoria', categoria_id FROM wh_dim_categoria
    UNION ALL SELECT 'dim_motivo', motivo_id FROM wh_dim_motivo
), pointers AS (
    SELECT unnest(['dim_proveedor', 'dim_ubicacion', 'dim_categoria', 'dim_motivo']) AS dimension,
           unnest([proveedor_id, ubicacion_id, categoria_id, motivo_id]) AS id
    FROM wh_fact_quejas
), pairs AS (
    SELECT dimension, m.id AS member, p.id AS pointer
    FROM members m FULL JOIN pointers p USING (dimension, id)
)
SELECT dimension,
       count(DISTINCT member) AS members,
       count(member) FILTER (pointer IS NULL) AS unused_members,
       count(pointer) FILTER (member IS NOT NULL) AS matched_rows,
       count(pointer) FILTER (member IS NULL) AS orphan_rows,
       count(DISTINCT pointer) FILTER (member IS NULL) AS orphan_ids
FROM unnest(['dim_proveedor', 'dim_ubicacion', 'dim_categoria', 'dim_motivo']) listed(dimension)
LEFT JOIN pairs USING (dimension)
GROUP BY dimension
