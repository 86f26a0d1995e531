WITH RECURSIVE named AS (
    SELECT proveedor_id, 'legal ' || folded(razon_social) AS name FROM wh_dim_proveedor
    UNION ALL
    SELECT proveedor_id, 'trade ' || folded(nombre_comercial) FROM wh_dim_proveedor
), reached AS (
    SELECT proveedor_id, proveedor_id AS other FROM wh_dim_proveedor
    UNION
    SELECT r.proveedor_id, b.proveedor_id
    FROM reached r
    JOIN named a ON a.proveedor_id = r.other
    JOIN named b ON b.name = a.name
)
SELECT r.proveedor_id, min(other) AS group_id, count(*) AS group_size,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS group_complaints
FROM reached r
LEFT JOIN (SELECT proveedor_id AS other, count(*) AS n FROM wh_fact_quejas GROUP BY 1) USING (other)
GROUP BY r.proveedor_id
