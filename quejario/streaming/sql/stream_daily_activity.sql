SELECT CAST(changed_at AS DATE) AS day, estado,
       count(*) FILTER (NOT is_late) AS on_time,
       count(*) FILTER (is_late) AS late,
       count(*) FILTER (NOT is_late AND estado_procesal = 'No Conciliada') AS unresolved
FROM (SELECT *, received_at > changed_at + INTERVAL 72 HOURS AS is_late FROM feed_changes)
GROUP BY ALL
