WITH flagged AS (
    SELECT *, is_missing(expediente) AS no_case, is_missing(fecha_ingreso) AS no_date,
           is_missing(estado_procesal) AS no_status, NOT (no_case OR no_date OR no_status) AS kept
    FROM all_records
)
SELECT source,
       count(kept) AS rows_read,
       count(*) FILTER (NOT kept) AS rows_dropped,
       count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (no_case) AS no_expediente,
       count(*) FILTER (no_date) AS no_fecha_ingreso,
       count(*) FILTER (no_status) AS no_estado_procesal,
       count(*) FILTER (kept AND as_day(fecha_ingreso) IS NULL) AS unparsed_dates,
       count(*) FILTER (kept AND NOT is_missing(anio_creacion) AND as_whole(anio_creacion) IS NULL)
           AS bad_years,
       count(*) FILTER (kept AND stripped(estado_procesal) = '') AS blank_statuses
FROM unnest(['quejas_raw', 'quejas_next']) listed(source)
LEFT JOIN flagged USING (source)
GROUP BY source
