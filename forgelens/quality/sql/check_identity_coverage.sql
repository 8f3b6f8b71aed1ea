WITH counts AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT rev FROM scmlog)) AS commits,
           (SELECT count(*) FROM (
               SELECT DISTINCT rev FROM scmlog
               JOIN people_uidentities ON people_id = author_id AND family = 'scm'))
               AS mapped_commits
)
SELECT *, commits = mapped_commits AS passed FROM counts
