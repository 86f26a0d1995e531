WITH openings AS (
    SELECT case_no, area_responsable, changed_at AS opened_at
    FROM feed_changes
    WHERE estado_procesal = 'Recibida'
    QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY changed_at, update_id) = 1
), watched AS (
    SELECT o.area_responsable, min(c.changed_at) AS closed_at,
           epoch_us(coalesce(min(c.changed_at), (SELECT max(changed_at) FROM feed_changes)))
               - epoch_us(opened_at) AS micros
    FROM openings o
    LEFT JOIN feed_changes c
      ON c.case_no = o.case_no AND c.changed_at >= opened_at AND c.estado_procesal IN
         ('Conciliada', 'No Conciliada', 'Desistida', 'Improcedente', 'Cancelada')
    GROUP BY o.case_no, o.area_responsable, opened_at
), steps AS (
    SELECT area_responsable, CAST(micros // 86400000000 AS INTEGER) AS "days",
           CAST(sum(count(*)) OVER (PARTITION BY area_responsable ORDER BY "days" DESC) AS BIGINT)
               AS at_risk,
           count(closed_at) AS closed
    FROM watched
    GROUP BY 1, 2
)
SELECT *,
       product(1 - closed / at_risk) OVER (PARTITION BY area_responsable ORDER BY "days")
           AS still_open
FROM steps
