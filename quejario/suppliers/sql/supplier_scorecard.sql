WITH reasons AS (
    SELECT proveedor_id, motivo_reclamacion AS top_reason
    FROM described_facts
    WHERE motivo_reclamacion <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY proveedor_id ORDER BY count(*) DESC, top_reason) = 1
)
SELECT proveedor_id, d.razon_social, d.nombre_comercial,
       count(expediente) AS complaints,
       count(*) FILTER (estado_procesal = 'Conciliada') AS resolved,
       count(*) FILTER (estado_procesal = 'No Conciliada') AS unresolved,
       resolved / nullif(resolved + unresolved, 0) AS resolved_rate,
       count(DISTINCT nullif(estado, '')) AS states,
       any_value(top_reason) AS top_reason,
       CAST(min(fecha_ingreso) AS DATE) AS first_filed,
       CAST(max(fecha_ingreso) AS DATE) AS last_filed
FROM wh_dim_proveedor d
LEFT JOIN described_facts USING (proveedor_id)
LEFT JOIN reasons USING (proveedor_id)
GROUP BY 1, 2, 3
