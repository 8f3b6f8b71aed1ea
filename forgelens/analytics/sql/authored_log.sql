-- The commit log rows of mapped accounts, with the author's uuid.
SELECT s.*, p.uuid
FROM scmlog s JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
