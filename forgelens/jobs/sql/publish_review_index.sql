SELECT 'dashboard-scr' AS index_name, 'review' AS doc_type, CAST(id AS VARCHAR) AS doc_id,
       * REPLACE (
           strftime(opened, '%Y-%m-%dT%H:%M:%S') AS opened,
           strftime(closed, '%Y-%m-%dT%H:%M:%S') AS closed)
FROM $review_table
UNION ALL BY NAME
SELECT 'dashboard-scr' AS index_name, 'event' AS doc_type, CAST(id AS VARCHAR) AS doc_id,
       * REPLACE (
           if(regexp_full_match(patchset, '\s*[+-]?[0-9]+\s*'), try_cast(patchset AS INTEGER), NULL)
               AS patchset,
           strftime(event_date, '%Y-%m-%dT%H:%M:%S') AS event_date,
           strftime(opened, '%Y-%m-%dT%H:%M:%S') AS opened,
           strftime(closed, '%Y-%m-%dT%H:%M:%S') AS closed)
FROM $review_event_table
