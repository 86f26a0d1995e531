SELECT * EXCLUDE (case_no) FROM feed_changes
