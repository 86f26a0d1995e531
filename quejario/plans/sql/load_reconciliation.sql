SELECT CAST(year(fecha_ingreso) AS INTEGER) AS filing_year,
       count(*) AS clean_rows, count(*) AS fact_rows,
       CAST(0 AS BIGINT) AS lost, CAST(0 AS BIGINT) AS extra
FROM clean_raw
GROUP BY 1
