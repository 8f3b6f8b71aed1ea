-- Every event of a known issue by a mapped actor, with the names of its null columns.
WITH joined AS (
    SELECT c.id, i.issue AS review, p.uuid, c.field, c.old_value AS patchset, c.new_value AS tag,
           c.changed_on AS event_date, u.name, u.is_bot AS bot, r.opened, r.closed, r.branch,
           r.project, r.patchsets, r.status, r.timeopen, 'Dashboard' AS dashboard
    FROM review_changes c
    JOIN issues i ON i.id = c.issue_id
    JOIN people_uidentities p ON p.people_id = c.changed_by AND p.family = 'scr'
    LEFT JOIN uidentities u ON u.uuid = p.uuid
    LEFT JOIN $review_table r ON r.review = i.issue
    WHERE c.field != 'Upload'
)
SELECT *, concat_ws(',',
    if(review IS NULL, 'review', NULL),
    if(uuid IS NULL, 'uuid', NULL),
    if(field IS NULL, 'field', NULL),
    if(patchset IS NULL, 'patchset', NULL),
    if(tag IS NULL, 'tag', NULL),
    if(event_date IS NULL, 'event_date', NULL),
    if(name IS NULL, 'name', NULL),
    if(bot IS NULL, 'bot', NULL),
    if(opened IS NULL, 'opened', NULL),
    if(closed IS NULL, 'closed', NULL),
    if(branch IS NULL, 'branch', NULL),
    if(project IS NULL, 'project', NULL),
    if(patchsets IS NULL, 'patchsets', NULL),
    if(status IS NULL, 'status', NULL),
    if(timeopen IS NULL, 'timeopen', NULL)) AS missing
FROM joined
