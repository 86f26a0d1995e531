WITH months AS (
    SELECT sector, CAST(date_trunc('month', fecha_ingreso) AS DATE) AS month_start, count(*) AS n
    FROM described_facts
    WHERE fecha_ingreso IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT m.*, e.n AS earlier, date_diff('month', e.month_start, m.month_start) AS back
    FROM months m
    JOIN months e ON m.sector IS NOT DISTINCT FROM e.sector AND e.month_start <= m.month_start
)
SELECT sector, month_start, n AS complaints,
       coalesce(max(earlier) FILTER (back = 1), 0) AS previous_month,
       coalesce(max(earlier) FILTER (back = 12), 0) AS year_ago,
       (n - year_ago) / nullif(year_ago, 0) AS yoy_growth,
       sum(earlier) FILTER (back <= 2) / 3 AS moving_avg,
       CAST(sum(earlier) FILTER (back < month(month_start)) AS BIGINT) AS year_to_date
FROM paired
GROUP BY sector, month_start, n
