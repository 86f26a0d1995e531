WITH marked AS (
    SELECT *, estado_procesal IS DISTINCT FROM lag(estado_procesal) OVER w AS starts
    FROM feed_changes
    WINDOW w AS (PARTITION BY case_no ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER w AS INTEGER) AS version
    FROM marked
    WINDOW w AS (PARTITION BY case_no ORDER BY changed_at, update_id)
)
SELECT case_no, version, estado_procesal,
       min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY case_no ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS changes
FROM numbered
GROUP BY case_no, version, estado_procesal
