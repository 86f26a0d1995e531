SELECT proveedor_id, day, complaints,
       CAST(coalesce(sum(complaints_then) FILTER (back <= 28), 0) AS BIGINT) AS previous_28,
       complaints / (nullif(previous_28, 0) / 28) AS ratio
FROM supplier_days
GROUP BY proveedor_id, day, complaints
HAVING complaints >= 5 AND 7 * complaints > previous_28
