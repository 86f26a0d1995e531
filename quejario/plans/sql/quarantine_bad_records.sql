SELECT DISTINCT
       update_id,
       concat_ws(
           ',',
           CASE WHEN is_missing(expediente) THEN 'no_expediente' END,
           CASE WHEN is_missing(fecha_ingreso) THEN 'no_fecha_ingreso' END,
           CASE WHEN is_missing(estado_procesal) THEN 'no_estado_procesal' END,
           CASE WHEN NOT is_missing(anio_creacion) AND as_whole(anio_creacion) IS NULL
                THEN 'bad_year' END
       ) AS reasons,
       * EXCLUDE (update_id, changed_at, received_at)
FROM quejas_feed
WHERE reasons <> ''
