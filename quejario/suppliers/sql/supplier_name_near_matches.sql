WITH legal AS (
    SELECT folded(razon_social) AS name, min(proveedor_id) AS id
    FROM wh_dim_proveedor
    GROUP BY 1
    HAVING length(name) >= 10
)
SELECT a.name AS name_a, b.name AS name_b,
       CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance, a.id AS id_a, b.id AS id_b
FROM legal a JOIN legal b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
WHERE distance <= 2
