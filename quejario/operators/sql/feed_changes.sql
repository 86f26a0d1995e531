SELECT stripped(expediente) AS case_no, * EXCLUDE (source, pos, notas)
FROM all_clean_rows
WHERE source = 'quejas_feed'
