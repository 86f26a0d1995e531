WITH fields AS (
    SELECT column_name, v, count(v) OVER (PARTITION BY column_name, v) AS frequency
    FROM (SELECT column_name, CASE WHEN NOT is_missing(field) THEN field END AS v FROM raw_fields)
)
SELECT column_name,
       count(frequency) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count,
       count(*) FILTER (stripped(v) <> v) AS padded_count,
       count(as_whole(v)) AS whole_count,
       count(as_day(v)) AS date_count,
       CAST(min(length(v)) AS INTEGER) AS min_length,
       CAST(max(length(v)) AS INTEGER) AS max_length,
       first(v ORDER BY frequency DESC, v) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM (DESCRIBE quejas_raw)
LEFT JOIN fields USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
