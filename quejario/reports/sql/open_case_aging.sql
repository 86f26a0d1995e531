WITH aged AS (
    SELECT area_responsable, DATE '2022-12-31' - CAST(fecha_ingreso AS DATE) AS days_old
    FROM described_facts
    WHERE estado_procesal IN ('Recibida', 'En Proceso')
)
SELECT area_responsable,
       CASE WHEN days_old > 365 THEN '366+' WHEN days_old > 90 THEN '91-365'
            WHEN days_old > 30 THEN '31-90' WHEN days_old >= 0 THEN '0-30'
            WHEN days_old < 0 THEN 'future' ELSE 'undated' END AS band,
       count(*) AS complaints,
       CAST(max(days_old) AS INTEGER) AS oldest_days,
       count(*) / sum(count(*)) OVER (PARTITION BY area_responsable) AS share
FROM aged
GROUP BY 1, 2
