SELECT * FROM $all_review_events WHERE missing != ''
