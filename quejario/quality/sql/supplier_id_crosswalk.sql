SELECT razon_social, nombre_comercial,
       min(proveedor_id) FILTER (source = 'quejas_raw') AS old_id,
       min(proveedor_id) FILTER (source = 'quejas_next') AS new_id,
       CASE WHEN new_id IS NULL THEN 'gone'
            WHEN old_id IS NULL THEN 'new'
            WHEN old_id = new_id THEN 'same'
            ELSE 'renumbered' END AS fate
FROM numbered_rows
GROUP BY razon_social, nombre_comercial
