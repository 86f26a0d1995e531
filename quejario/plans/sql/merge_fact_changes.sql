-- The four dimensions are handled as one list of (dim, a, b) members.
WITH stored AS (
    SELECT 1 AS dim, proveedor_id AS id, razon_social AS a, nombre_comercial AS b
    FROM wh_dim_proveedor
    UNION ALL SELECT 2, ubicacion_id, estado, area_responsable FROM wh_dim_ubicacion
    UNION ALL SELECT 3, categoria_id, giro, sector FROM wh_dim_categoria
    UNION ALL SELECT 4, motivo_id, motivo_reclamacion, NULL FROM wh_dim_motivo
), taken AS (
    SELECT dim, max(id) AS highest
    FROM (
        SELECT dim, id FROM stored
        UNION ALL
        SELECT unnest([1, 2, 3, 4]), unnest([proveedor_id, ubicacion_id, categoria_id, motivo_id])
        FROM wh_fact_quejas
    )
    GROUP BY dim
), mentions AS (
    SELECT update_id, unnest([1, 2, 3, 4]) AS dim,
           unnest([razon_social, estado, giro, motivo_reclamacion]) AS a,
           unnest([nombre_comercial, area_responsable, sector, NULL]) AS b
    FROM feed_changes
), matched AS (
    SELECT m.update_id, m.dim, min(s.id) AS id,
           min(m.update_id) OVER (PARTITION BY m.dim, m.a, m.b) AS first_seen
    FROM mentions m
    LEFT JOIN stored s
      ON s.dim = m.dim AND s.a IS NOT DISTINCT FROM m.a AND s.b IS NOT DISTINCT FROM m.b
    GROUP BY m.update_id, m.dim, m.a, m.b
), numbered AS (
    SELECT update_id, dim,
           coalesce(id, coalesce(highest, 0)
               + dense_rank() OVER (PARTITION BY dim, id IS NULL ORDER BY first_seen)) AS id
    FROM matched LEFT JOIN taken USING (dim)
)
SELECT _id, expediente, fecha_ingreso, anio_creacion, estado_procesal, ids[1] AS proveedor_id,
       ids[2] AS ubicacion_id, ids[3] AS categoria_id, ids[4] AS motivo_id,
       CASE WHEN case_no IN (SELECT stripped(f.expediente) FROM wh_fact_quejas f)
            THEN 'updated' ELSE 'inserted' END AS action
FROM latest_changes
JOIN (SELECT update_id, list(id ORDER BY dim) AS ids FROM numbered GROUP BY 1) USING (update_id)
UNION ALL
SELECT *, 'kept'
FROM wh_fact_quejas
WHERE stripped(expediente) NOT IN (SELECT case_no FROM feed_changes)
