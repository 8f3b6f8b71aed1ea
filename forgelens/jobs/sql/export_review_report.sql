SELECT * REPLACE (CAST(epoch(opened) AS BIGINT) AS opened, CAST(epoch(closed) AS BIGINT) AS closed)
FROM $review_table
