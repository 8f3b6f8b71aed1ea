WITH commit_accounts AS (SELECT people_id FROM people_uidentities WHERE family = 'scm'),
review_accounts AS (SELECT people_id FROM people_uidentities WHERE family = 'scr'),
counts (reference, total_rows, null_rows, orphan_rows, orphan_keys) AS (
    SELECT 'actions.commit_id', count(*), count(*) - count(commit_id),
           count(commit_id) FILTER (WHERE commit_id NOT IN (SELECT id FROM scmlog)),
           count(DISTINCT commit_id) FILTER (WHERE commit_id NOT IN (SELECT id FROM scmlog))
    FROM actions
    UNION ALL
    SELECT 'commits_lines.commit_id', count(*), count(*) - count(commit_id),
           count(commit_id) FILTER (WHERE commit_id NOT IN (SELECT id FROM scmlog)),
           count(DISTINCT commit_id) FILTER (WHERE commit_id NOT IN (SELECT id FROM scmlog))
    FROM commits_lines
    UNION ALL
    SELECT 'actions.branch_id', count(*), count(*) - count(branch_id),
           count(branch_id) FILTER (WHERE branch_id NOT IN (SELECT id FROM branches)),
           count(DISTINCT branch_id) FILTER (WHERE branch_id NOT IN (SELECT id FROM branches))
    FROM actions
    UNION ALL
    SELECT 'scmlog.repository_id', count(*), count(*) - count(repository_id),
           count(repository_id) FILTER (WHERE repository_id NOT IN (SELECT id FROM repositories)),
           count(DISTINCT repository_id)
               FILTER (WHERE repository_id NOT IN (SELECT id FROM repositories))
    FROM scmlog
    UNION ALL
    SELECT 'issues.tracker_id', count(*), count(*) - count(tracker_id),
           count(tracker_id) FILTER (WHERE tracker_id NOT IN (SELECT id FROM trackers)),
           count(DISTINCT tracker_id) FILTER (WHERE tracker_id NOT IN (SELECT id FROM trackers))
    FROM issues
    UNION ALL
    SELECT 'review_changes.issue_id', count(*), count(*) - count(issue_id),
           count(issue_id) FILTER (WHERE issue_id NOT IN (SELECT id FROM issues)),
           count(DISTINCT issue_id) FILTER (WHERE issue_id NOT IN (SELECT id FROM issues))
    FROM review_changes
    UNION ALL
    SELECT 'people_uidentities.uuid', count(*), count(*) - count(uuid),
           count(uuid) FILTER (WHERE uuid NOT IN (SELECT uuid FROM uidentities)),
           count(DISTINCT uuid) FILTER (WHERE uuid NOT IN (SELECT uuid FROM uidentities))
    FROM people_uidentities
    UNION ALL
    SELECT 'scmlog.author_id', count(*), count(*) - count(author_id),
           count(author_id) FILTER (WHERE author_id NOT IN (FROM commit_accounts)),
           count(DISTINCT author_id) FILTER (WHERE author_id NOT IN (FROM commit_accounts))
    FROM scmlog
    UNION ALL
    SELECT 'issues.submitted_by', count(*), count(*) - count(submitted_by),
           count(submitted_by) FILTER (WHERE submitted_by NOT IN (FROM review_accounts)),
           count(DISTINCT submitted_by) FILTER (WHERE submitted_by NOT IN (FROM review_accounts))
    FROM issues
    UNION ALL
    SELECT 'review_changes.changed_by', count(*), count(*) - count(changed_by),
           count(changed_by) FILTER (WHERE changed_by NOT IN (FROM review_accounts)),
           count(DISTINCT changed_by) FILTER (WHERE changed_by NOT IN (FROM review_accounts))
    FROM review_changes
)
SELECT * FROM counts
