WITH outcomes AS (
    SELECT _id IS NOT NULL AS id_present,
           fecha_ingreso IS NOT NULL AS date_parsed,
           count(*) OVER (PARTITION BY stripped(expediente)) = 1 AS case_unique,
           coalesce(razon_social, '') <> '' AS supplier_named,
           estado_procesal IN ('Recibida', 'En Proceso', 'Conciliada', 'No Conciliada',
                               'Desistida', 'Improcedente', 'Cancelada') AS status_known,
           CASE WHEN _id IS NOT NULL THEN count(*) OVER (PARTITION BY _id) = 1 END AS id_unique,
           fecha_ingreso BETWEEN '2000-01-01' AND '2025-12-31' AS date_in_range,
           anio_creacion = year(fecha_ingreso) AS year_matches_date
    FROM clean_raw
)
SELECT rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed, failed = 0 AS passed
FROM unnest(['id_present', 'date_parsed', 'case_unique', 'supplier_named', 'status_known',
             'id_unique', 'date_in_range', 'year_matches_date']) listed(rule)
LEFT JOIN (FROM outcomes UNPIVOT (holds FOR rule IN (COLUMNS(*)))) USING (rule)
GROUP BY rule
