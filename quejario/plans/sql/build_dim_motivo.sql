SELECT row_number() OVER (ORDER BY min(pos)) AS motivo_id, motivo_reclamacion
FROM clean_raw
GROUP BY motivo_reclamacion
