WITH opened AS (
    SELECT case_no, min(changed_at) AS opened_at, opened_at + INTERVAL 30 DAYS AS due_at
    FROM feed_changes
    WHERE estado_procesal = 'Recibida'
    GROUP BY case_no
)
SELECT case_no, opened_at, due_at,
       min(changed_at) FILTER (
           changed_at >= opened_at AND estado_procesal IN
               ('Conciliada', 'No Conciliada', 'Desistida', 'Improcedente', 'Cancelada')
       ) AS closed_at
FROM opened JOIN feed_changes USING (case_no)
WHERE due_at < (SELECT max(changed_at) FROM feed_changes)
GROUP BY case_no, opened_at, due_at
HAVING closed_at IS NULL OR closed_at > due_at
