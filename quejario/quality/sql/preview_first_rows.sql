SELECT * FROM clean_raw ORDER BY pos LIMIT 5
