SELECT giro,
       CAST(row_number() OVER (PARTITION BY giro ORDER BY count(*) DESC, motivo_reclamacion)
           AS INTEGER) AS place,
       motivo_reclamacion,
       count(*) AS complaints,
       count(*) / sum(count(*)) OVER (PARTITION BY giro) AS share,
       share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY motivo_reclamacion) AS lift
FROM described_facts
WHERE motivo_reclamacion <> ''
GROUP BY giro, motivo_reclamacion
QUALIFY place <= 3
