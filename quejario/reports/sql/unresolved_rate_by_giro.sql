WITH counts AS (
    SELECT giro, count(*) AS complaints,
           count(*) FILTER (estado_procesal IN ('Conciliada', 'No Conciliada')) AS decided,
           count(*) FILTER (estado_procesal = 'No Conciliada') AS unresolved,
           unresolved / nullif(decided, 0) AS rate
    FROM described_facts
    GROUP BY giro
)
SELECT *,
       CASE WHEN rate = 0 THEN 0
            ELSE (rate + 1.96 ** 2 / (2 * decided)
                  - 1.96 * sqrt(rate * (1 - rate) / decided + 1.96 ** 2 / (4 * decided ** 2)))
                 / (1 + 1.96 ** 2 / decided) END AS rate_low
FROM counts
