SELECT _id, expediente, fecha_ingreso, anio_creacion, estado_procesal,
       proveedor_id, ubicacion_id, categoria_id, motivo_id,
       razon_social, nombre_comercial, giro, sector, area_responsable, estado, motivo_reclamacion
FROM numbered_rows
WHERE source = 'quejas_next'
