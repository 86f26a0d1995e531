WITH stays AS (
    SELECT area_responsable, estado_procesal, changed_at,
           lead(changed_at, 1, TIMESTAMP 'infinity')
               OVER (PARTITION BY case_no ORDER BY changed_at, update_id) AS replaced_at
    FROM feed_changes
), midnights AS (
    SELECT unnest(generate_series(DATE '2023-01-02', DATE '2023-05-01', INTERVAL 1 DAY)) AS midnight
)
SELECT CAST(midnight AS DATE) - 1 AS day, area_responsable, estado_procesal, count(*) AS cases
FROM stays JOIN midnights ON changed_at < midnight AND replaced_at >= midnight
GROUP BY ALL
