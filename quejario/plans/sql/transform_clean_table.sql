SELECT * EXCLUDE (source, update_id, changed_at, received_at)
FROM all_clean_rows
WHERE source = 'quejas_raw'
