SELECT * EXCLUDE (source, update_id, changed_at, received_at, notas)
FROM all_clean_rows
WHERE source = 'quejas_next'
