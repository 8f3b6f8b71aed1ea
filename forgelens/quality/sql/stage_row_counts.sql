SELECT 'commits' AS stage, count(*) AS row_count FROM $master_commit_table
UNION ALL SELECT 'persons', count(*) FROM $commit_persons
UNION ALL SELECT 'orgs', count(*) FROM $commit_orgs
UNION ALL SELECT 'repos', count(*) FROM $repo_table
UNION ALL SELECT 'reviews', count(*) FROM $review_table
UNION ALL SELECT 'events', count(*) FROM $all_review_events
UNION ALL SELECT 'complete_events', count(*) FROM $review_event_table
UNION ALL SELECT 'submitters', count(*) FROM $review_submitters
UNION ALL SELECT 'actors', count(*) FROM $event_actors
UNION ALL SELECT 'opened', count(*) FROM (
    SELECT DISTINCT issue_id FROM review_changes
    WHERE field = 'Upload'
       OR (field = 'status' AND new_value = 'UPLOADED' AND try_cast(old_value AS DOUBLE) = 1))
UNION ALL SELECT 'closed', count(*) FROM (
    SELECT DISTINCT issue_id FROM review_changes
    WHERE field = 'status' AND new_value IN ('MERGED', 'ABANDONED'))
UNION ALL SELECT 'patchsets', count(*) FROM (
    SELECT DISTINCT issue_id FROM review_changes WHERE old_value != '')
