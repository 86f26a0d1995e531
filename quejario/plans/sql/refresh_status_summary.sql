WITH movements AS (
    SELECT giro, estado_procesal, true AS is_fact,
           stripped(expediente) IN (SELECT case_no FROM latest_changes) AS is_replaced
    FROM described_facts
    UNION ALL
    SELECT giro, estado_procesal, false, false FROM latest_changes
)
SELECT giro, estado_procesal,
       count(*) FILTER (is_fact) AS count_before,
       count(*) FILTER (is_replaced) AS removed,
       count(*) FILTER (NOT is_fact) AS added,
       count(*) FILTER (NOT is_replaced) AS count_after
FROM movements
GROUP BY giro, estado_procesal
