SELECT id, review,
       strftime(opened, '%Y-%m-%dT%H:%M:%S') AS opened,
       strftime(closed, '%Y-%m-%dT%H:%M:%S') AS closed,
       date_sub('second', r.opened, r.closed) AS duration
FROM $review_table r
