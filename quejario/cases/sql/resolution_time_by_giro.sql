WITH decisions AS (
    SELECT giro, CAST(changed_at AS DATE) - CAST(fecha_ingreso AS DATE) AS duration
    FROM feed_changes
    WHERE estado_procesal IN ('Conciliada', 'No Conciliada')
    QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY changed_at, update_id) = 1
)
SELECT giro, count(*) AS cases, avg(duration) AS mean_days,
       quantile_cont(duration, 0.5) AS median_days, quantile_cont(duration, 0.9) AS p90_days
FROM decisions
WHERE duration >= 0
GROUP BY giro
