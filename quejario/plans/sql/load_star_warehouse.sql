SELECT _id, expediente, fecha_ingreso, anio_creacion, estado_procesal,
       proveedor_id, ubicacion_id, categoria_id, motivo_id
FROM numbered_rows
WHERE source = 'quejas_raw'
