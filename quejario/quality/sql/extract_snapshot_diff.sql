WITH cases AS (
    SELECT *, stripped(expediente) AS case_no
    FROM all_clean_rows
    QUALIFY pos = max(pos) OVER (PARTITION BY source, case_no)
), compared AS (
    SELECT case_no, o.estado_procesal AS old_status, n.estado_procesal AS new_status,
           CASE WHEN o.pos IS NULL THEN 'added' WHEN n.pos IS NULL THEN 'removed' ELSE 'changed' END
               AS change,
           concat_ws(
               ',',
               if(o.anio_creacion IS DISTINCT FROM n.anio_creacion, 'anio_creacion', NULL),
               if(o.area_responsable IS DISTINCT FROM n.area_responsable, 'area_responsable', NULL),
               if(o.estado IS DISTINCT FROM n.estado, 'estado', NULL),
               if(o.estado_procesal IS DISTINCT FROM n.estado_procesal, 'estado_procesal', NULL),
               if(o.fecha_ingreso IS DISTINCT FROM n.fecha_ingreso, 'fecha_ingreso', NULL),
               if(o.giro IS DISTINCT FROM n.giro, 'giro', NULL),
               if(o.motivo_reclamacion IS DISTINCT FROM n.motivo_reclamacion,
                  'motivo_reclamacion', NULL),
               if(o.nombre_comercial IS DISTINCT FROM n.nombre_comercial, 'nombre_comercial', NULL),
               if(o.razon_social IS DISTINCT FROM n.razon_social, 'razon_social', NULL),
               if(o.sector IS DISTINCT FROM n.sector, 'sector', NULL)
           ) AS differing
    FROM (SELECT * FROM cases WHERE source = 'quejas_raw') o
    FULL JOIN (SELECT * FROM cases WHERE source = 'quejas_next') n USING (case_no)
)
SELECT case_no, change, if(change = 'changed', differing, NULL) AS changed_columns,
       old_status, new_status
FROM compared
WHERE differing <> ''
