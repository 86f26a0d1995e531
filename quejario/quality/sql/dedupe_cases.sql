SELECT stripped(expediente) AS case_no, *,
       count(*) OVER w AS records,
       count(DISTINCT (fecha_ingreso, anio_creacion, estado_procesal, razon_social,
                       nombre_comercial, giro, sector, area_responsable, estado,
                       motivo_reclamacion)) OVER w AS versions
FROM clean_raw
WINDOW w AS (PARTITION BY stripped(expediente))
QUALIFY pos = max(pos) OVER w
