SELECT source, column_name, spelling
FROM all_clean_rows UNPIVOT INCLUDE NULLS (
    spelling FOR column_name IN (estado_procesal, razon_social, nombre_comercial, giro, sector,
                                 area_responsable, estado, motivo_reclamacion)
)
