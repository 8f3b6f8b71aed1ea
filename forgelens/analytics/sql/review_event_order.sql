WITH events AS (
    SELECT c.id, i.issue AS review, c.old_value AS patchset, c.changed_on AS event_date
    FROM review_changes c
    JOIN issues i ON i.id = c.issue_id
    JOIN people_uidentities p ON p.people_id = c.changed_by AND p.family = 'scr'
    WHERE c.field != 'Upload'
)
SELECT *, row_number() OVER reading - 1 AS position,
       if(review = lag(review) OVER reading AND patchset = lag(patchset) OVER reading,
          date_sub('second', lag(event_date) OVER reading, event_date), NULL) AS pause_seconds
FROM events
WINDOW reading AS (ORDER BY review NULLS FIRST, patchset NULLS FIRST, event_date NULLS FIRST, id)
