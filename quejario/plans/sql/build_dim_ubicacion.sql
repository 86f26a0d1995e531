SELECT row_number() OVER (ORDER BY min(pos)) AS ubicacion_id, estado, area_responsable
FROM clean_raw
GROUP BY estado, area_responsable
