WITH written AS (
    SELECT uuid, rev, commit_date - to_seconds(commit_date_tz) AS seen FROM $authored_log
), submitted AS (
    SELECT uuid, issue FROM issues JOIN people_uidentities ON people_id = submitted_by
    WHERE family = 'scr'
), acted AS (
    SELECT uuid, field, issue_id, changed_on AS seen
    FROM review_changes JOIN people_uidentities ON people_id = changed_by
    WHERE family = 'scr'
), sightings AS (
    SELECT uuid, seen FROM written UNION ALL SELECT uuid, seen FROM acted
)
SELECT uuid, name, is_bot AS bot,
       (SELECT count(DISTINCT rev) FROM written x WHERE x.uuid = u.uuid) AS commits,
       (SELECT count(DISTINCT issue) FROM submitted x WHERE x.uuid = u.uuid) AS reviews_submitted,
       (SELECT count(DISTINCT issue_id) FROM acted x
        WHERE x.uuid = u.uuid AND field = 'Code-Review') AS reviews_voted,
       (SELECT min(seen) FROM sightings x WHERE x.uuid = u.uuid) AS first_seen,
       (SELECT max(seen) FROM sightings x WHERE x.uuid = u.uuid) AS last_seen
FROM uidentities u
