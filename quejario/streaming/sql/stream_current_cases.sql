SELECT case_no, update_id, changed_at,
       (SELECT min(c.changed_at) FROM feed_changes c WHERE c.case_no = l.case_no)
           AS first_changed_at,
       * EXCLUDE (case_no, update_id, changed_at, received_at)
FROM latest_changes l
