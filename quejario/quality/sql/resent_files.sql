SELECT file_id, file_name, strlen(content) AS size_bytes,
       min(file_id) OVER w AS first_file_id, count(*) OVER w AS times_sent
FROM csv_files
WHERE content IS NOT NULL
WINDOW w AS (PARTITION BY content)
QUALIFY file_id > first_file_id
