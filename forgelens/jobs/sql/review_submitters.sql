SELECT DISTINCT u.uuid, u.name, u.is_bot AS bot
FROM issues i
JOIN people_uidentities p ON p.people_id = i.submitted_by AND p.family = 'scr'
JOIN uidentities u ON u.uuid = p.uuid
