WITH ranked AS (
    SELECT proveedor_id, count(*) AS complaints,
           row_number() OVER w AS place,
           CAST(sum(count(*)) OVER w AS BIGINT) AS cumulative,
           sum(count(*)) OVER () AS overall
    FROM wh_fact_quejas
    GROUP BY proveedor_id
    WINDOW w AS (ORDER BY count(*) DESC, proveedor_id)
)
SELECT * EXCLUDE (overall), cumulative / overall AS cumulative_share,
       CASE WHEN cumulative - complaints < 0.8 * overall THEN 'A'
            WHEN cumulative - complaints < 0.95 * overall THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
