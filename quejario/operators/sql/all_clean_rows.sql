-- The complete records without a bad year, typed and stripped.
WITH nulled AS (
    SELECT source, pos, update_id, changed_at, received_at, expediente,
           as_whole(_id) AS _id,
           CAST(as_day(fecha_ingreso) AS TIMESTAMP) AS fecha_ingreso,
           as_whole(anio_creacion) AS anio_creacion,
           list_transform(
               [estado_procesal, razon_social, nombre_comercial, giro, sector, area_responsable,
                estado, motivo_reclamacion],
               lambda field: CASE WHEN NOT is_missing(field) THEN stripped(field) END
           ) AS texts,
           CASE WHEN NOT is_missing(notas) THEN notas END AS notas
    FROM all_records r
    WHERE NOT is_missing(r.expediente)
      AND NOT is_missing(r.fecha_ingreso)
      AND NOT is_missing(r.estado_procesal)
      AND (is_missing(r.anio_creacion) OR as_whole(r.anio_creacion) IS NOT NULL)
)
SELECT source, pos, update_id, changed_at, received_at,
       _id, expediente, fecha_ingreso, anio_creacion,
       texts[1] AS estado_procesal, texts[2] AS razon_social, texts[3] AS nombre_comercial,
       texts[4] AS giro, texts[5] AS sector, texts[6] AS area_responsable, texts[7] AS estado,
       texts[8] AS motivo_reclamacion, notas
FROM nulled
