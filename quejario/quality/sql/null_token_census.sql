SELECT column_name, token,
       count(*) FILTER (field = token) AS exact_count,
       count(*) FILTER (field <> token) AS padded_count
FROM (SELECT *, stripped(field) AS token FROM raw_fields)
WHERE column_name <> 'notas' AND field IS NOT NULL AND is_missing(token)
GROUP BY column_name, token
