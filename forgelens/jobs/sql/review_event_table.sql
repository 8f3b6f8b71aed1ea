SELECT * EXCLUDE (missing) FROM $all_review_events WHERE missing = ''
