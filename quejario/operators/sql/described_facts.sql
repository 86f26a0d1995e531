SELECT *, CAST(year(fecha_ingreso) AS INTEGER) AS filing_year
FROM wh_fact_quejas
LEFT JOIN wh_dim_proveedor USING (proveedor_id)
LEFT JOIN wh_dim_ubicacion USING (ubicacion_id)
LEFT JOIN wh_dim_categoria USING (categoria_id)
LEFT JOIN wh_dim_motivo USING (motivo_id)
