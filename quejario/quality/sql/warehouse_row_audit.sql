SELECT 'fact_quejas' AS table_name, count(*) AS row_count FROM clean_raw
UNION ALL
SELECT 'dim_proveedor', count(*)
FROM (SELECT DISTINCT razon_social, nombre_comercial FROM clean_raw)
UNION ALL
SELECT 'dim_ubicacion', count(*) FROM (SELECT DISTINCT estado, area_responsable FROM clean_raw)
UNION ALL
SELECT 'dim_categoria', count(*) FROM (SELECT DISTINCT giro, sector FROM clean_raw)
UNION ALL
SELECT 'dim_motivo', count(*) FROM (SELECT DISTINCT motivo_reclamacion FROM clean_raw)
