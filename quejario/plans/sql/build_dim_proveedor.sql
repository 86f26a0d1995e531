SELECT row_number() OVER (ORDER BY min(pos)) AS proveedor_id, razon_social, nombre_comercial
FROM clean_raw
GROUP BY razon_social, nombre_comercial
