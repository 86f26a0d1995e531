SELECT *, false AS is_new FROM wh_dim_proveedor
UNION ALL
SELECT coalesce(greatest((SELECT max(proveedor_id) FROM wh_dim_proveedor),
                         (SELECT max(proveedor_id) FROM wh_fact_quejas)), 0)
           + row_number() OVER (ORDER BY min(update_id)),
       razon_social, nombre_comercial, true
FROM feed_changes c
WHERE NOT EXISTS (
    SELECT 1 FROM wh_dim_proveedor d
    WHERE d.razon_social IS NOT DISTINCT FROM c.razon_social
      AND d.nombre_comercial IS NOT DISTINCT FROM c.nombre_comercial
)
GROUP BY razon_social, nombre_comercial
