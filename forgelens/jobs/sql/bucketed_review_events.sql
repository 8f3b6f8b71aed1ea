SELECT * FROM $review_event_table
