SELECT *
FROM feed_changes
QUALIFY row_number() OVER (PARTITION BY case_no ORDER BY changed_at DESC, update_id DESC) = 1
