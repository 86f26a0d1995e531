SELECT estado,
       CAST(row_number() OVER (PARTITION BY estado ORDER BY count(*) DESC, razon_social) AS INTEGER)
           AS place,
       razon_social,
       count(*) AS unresolved,
       count(*) / sum(count(*)) OVER (PARTITION BY estado) AS share
FROM described_facts
WHERE estado_procesal = 'No Conciliada' AND razon_social <> ''
GROUP BY estado, razon_social
QUALIFY place <= 5
