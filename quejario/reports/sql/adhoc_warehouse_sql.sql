SELECT estado, sector,
       count(*) AS complaints,
       count(*) FILTER (estado_procesal = 'No Conciliada') AS unresolved,
       count(DISTINCT razon_social) AS companies,
       count(DISTINCT motivo_reclamacion) AS reasons
FROM described_facts
GROUP BY estado, sector
