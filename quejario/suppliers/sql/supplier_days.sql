-- Each supplier's days, once with every earlier day of that supplier, `back` days before.
WITH daily AS (
    SELECT proveedor_id, CAST(fecha_ingreso AS DATE) AS day, count(*) AS complaints,
           count(*) FILTER (estado_procesal = 'No Conciliada') AS unresolved
    FROM wh_fact_quejas
    WHERE fecha_ingreso IS NOT NULL
    GROUP BY ALL
)
SELECT d.proveedor_id, d.day, d.complaints, d.day - e.day AS back,
       e.complaints AS complaints_then, e.unresolved AS unresolved_then
FROM daily d
LEFT JOIN daily e ON e.proveedor_id = d.proveedor_id AND e.day < d.day
