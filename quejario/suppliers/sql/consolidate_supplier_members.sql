WITH survivors AS (
    SELECT proveedor_id,
           min(proveedor_id) OVER (PARTITION BY folded(razon_social), folded(nombre_comercial))
               AS survivor
    FROM wh_dim_proveedor
)
SELECT f.* REPLACE (coalesce(survivor, f.proveedor_id) AS proveedor_id),
       f.proveedor_id AS old_proveedor_id
FROM wh_fact_quejas f
LEFT JOIN survivors s ON s.proveedor_id = f.proveedor_id
