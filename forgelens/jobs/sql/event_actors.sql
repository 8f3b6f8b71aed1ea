SELECT DISTINCT u.uuid, u.name, u.is_bot AS bot
FROM review_changes c
JOIN people_uidentities p ON p.people_id = c.changed_by AND p.family = 'scr'
JOIN uidentities u ON u.uuid = p.uuid
