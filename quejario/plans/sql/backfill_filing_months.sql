WITH stored AS (
    SELECT * FROM clean_raw
    WHERE fecha_ingreso IS NULL OR fecha_ingreso NOT BETWEEN '2025-07-01' AND '2026-01-31'
    UNION ALL
    SELECT * FROM clean_next WHERE fecha_ingreso BETWEEN '2025-07-01' AND '2026-01-31'
)
SELECT CAST(date_trunc('month', fecha_ingreso) AS DATE) AS month_start,
       count(*) AS row_count,
       count(DISTINCT stripped(expediente)) AS cases,
       count(*) FILTER (estado_procesal = 'No Conciliada') AS unresolved
FROM stored
GROUP BY 1
