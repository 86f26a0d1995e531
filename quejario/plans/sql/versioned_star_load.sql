WITH loaded AS (
    SELECT CASE source WHEN 'quejas_raw' THEN 1 ELSE 2 END AS load_no, *
    FROM all_clean_rows WHERE source <> 'quejas_feed'
), seen AS (
    SELECT *, min([load_no, pos]) OVER (PARTITION BY razon_social, nombre_comercial) AS supplier,
           min([load_no, pos]) OVER (PARTITION BY estado, area_responsable) AS place,
           min([load_no, pos]) OVER (PARTITION BY giro, sector) AS category,
           min([load_no, pos]) OVER (PARTITION BY motivo_reclamacion) AS reason
    FROM loaded
), cases AS MATERIALIZED (
    SELECT load_no, stripped(expediente) AS case_no,
           struct_pack(fecha_ingreso, anio_creacion, estado_procesal,
                       proveedor_id := dense_rank() OVER (ORDER BY supplier),
                       ubicacion_id := dense_rank() OVER (ORDER BY place),
                       categoria_id := dense_rank() OVER (ORDER BY category),
                       motivo_id := dense_rank() OVER (ORDER BY reason)) AS tracked
    FROM seen
    QUALIFY row_number() OVER (PARTITION BY load_no, case_no ORDER BY pos DESC) = 1
), compared AS (
    SELECT own.*,
           CASE WHEN other.case_no IS NULL THEN 'removed'
                WHEN own.tracked IS DISTINCT FROM other.tracked THEN 'changed' END AS difference
    FROM cases own
    LEFT JOIN cases other ON other.case_no = own.case_no AND other.load_no = 3 - own.load_no
)
SELECT case_no, load_no AS from_load,
       CASE WHEN load_no = 1 AND difference IS NOT NULL THEN 2 END AS to_load,
       CASE WHEN load_no = 1 THEN difference END AS ended_by, unnest(tracked)
FROM compared
WHERE load_no = 1 OR difference IS NOT NULL
