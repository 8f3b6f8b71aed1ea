-- Code reviews of known issues by mapped accounts. `submitter` is null if unmapped.
SELECT c.*, v.uuid AS voter, s.uuid AS submitter
FROM review_changes c
JOIN issues i ON i.id = c.issue_id
JOIN people_uidentities v ON v.people_id = c.changed_by AND v.family = 'scr'
LEFT JOIN people_uidentities s ON s.people_id = i.submitted_by AND s.family = 'scr'
WHERE c.field = 'Code-Review'
