WITH rated AS (
    SELECT area_responsable, estado_procesal IN ('Recibida', 'En Proceso') AS is_open,
           CASE estado_procesal WHEN 'No Conciliada' THEN 1 WHEN 'Conciliada' THEN 0 END AS outcome,
           avg(outcome) OVER (PARTITION BY giro) AS giro_rate
    FROM described_facts
)
SELECT area_responsable,
       count(*) FILTER (is_open) AS still_open,
       count(*) FILTER (outcome = 0) AS resolved,
       count(*) FILTER (outcome = 1) AS unresolved,
       count(*) FILTER (outcome IS NULL AND NOT is_open) AS other,
       coalesce(sum(giro_rate) FILTER (outcome IS NOT NULL), 0) AS expected,
       unresolved / nullif(expected, 0) AS ratio
FROM rated
GROUP BY area_responsable
