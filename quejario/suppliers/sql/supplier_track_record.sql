WITH records AS (
    SELECT proveedor_id, day,
           CAST(coalesce(sum(complaints_then), 0) AS BIGINT) AS earlier_total,
           CAST(coalesce(sum(unresolved_then), 0) AS BIGINT) AS earlier_unresolved,
           CAST(coalesce(sum(complaints_then) FILTER (back <= 90), 0) AS BIGINT) AS earlier_90d,
           CAST(min(back) AS INTEGER) AS days_since_last
    FROM supplier_days
    GROUP BY proveedor_id, day
)
SELECT _id, expediente, fecha_ingreso, f.proveedor_id, r.* EXCLUDE (proveedor_id, day)
FROM wh_fact_quejas f
LEFT JOIN records r ON r.proveedor_id = f.proveedor_id AND r.day = CAST(f.fecha_ingreso AS DATE)
