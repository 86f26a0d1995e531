WITH placed AS (
    SELECT proveedor_id, CAST(date_trunc('month', fecha_ingreso) AS DATE) AS month_start,
           12 * year(month_start) + month(month_start)
               - dense_rank() OVER (PARTITION BY proveedor_id ORDER BY month_start) AS run
    FROM wh_fact_quejas
    WHERE estado_procesal = 'No Conciliada' AND fecha_ingreso IS NOT NULL
)
SELECT proveedor_id, min(month_start) AS first_month, max(month_start) AS last_month,
       CAST(count(DISTINCT month_start) AS INTEGER) AS months, count(*) AS unresolved
FROM placed
GROUP BY proveedor_id, run
HAVING count(DISTINCT month_start) >= 3
