SELECT CAST(grouping(estado, sector, filing_year) AS INTEGER) AS level, estado, sector, filing_year,
       count(*) AS complaints,
       count(*) FILTER (estado_procesal = 'No Conciliada') AS unresolved,
       count(DISTINCT proveedor_id) AS suppliers
FROM described_facts
GROUP BY CUBE (estado, sector, filing_year)
HAVING count(*) > 0
