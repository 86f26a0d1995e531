SELECT a.estado_procesal AS from_status, b.estado_procesal AS to_status,
       count(*) AS transitions,
       count(DISTINCT a.case_no) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY a.estado_procesal) AS share,
       avg(epoch_us(b.valid_from) - epoch_us(a.valid_from)) / 3.6e9 AS mean_hours
FROM case_status_history a
JOIN case_status_history b ON a.case_no = b.case_no AND b.version = a.version + 1
GROUP BY 1, 2
