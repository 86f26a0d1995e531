WITH counts AS (
    SELECT column_name,
           count(*) FILTER (source = 'quejas_raw') AS o,
           count(*) FILTER (source = 'quejas_next') AS n
    FROM clean_texts
    WHERE source <> 'quejas_feed'
    GROUP BY column_name, spelling
), shifts AS (
    SELECT *, abs(o / nullif(sum(o) OVER w, 0) - n / nullif(sum(n) OVER w, 0)) AS shift
    FROM counts
    WINDOW w AS (PARTITION BY column_name)
)
SELECT column_name,
       count(*) FILTER (o > 0) AS old_values,
       count(*) FILTER (n > 0) AS new_values,
       count(*) FILTER (o = 0) AS appeared,
       count(*) FILTER (n = 0) AS vanished,
       sum(shift) / 2 AS distance
FROM unnest(['estado_procesal', 'razon_social', 'nombre_comercial', 'giro', 'sector',
             'area_responsable', 'estado', 'motivo_reclamacion']) listed(column_name)
LEFT JOIN shifts USING (column_name)
GROUP BY column_name
