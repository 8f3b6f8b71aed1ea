WITH RECURSIVE signs AS (
    SELECT uuid, 'name' AS kind, lower(trim(name, ' ')) AS sign FROM uidentities WHERE sign LIKE '% %'
    UNION ALL
    SELECT uuid, 'email', lower(trim(email, ' ')) FROM uidentities WHERE email LIKE '%@%'
), reachable AS (
    SELECT uuid, uuid AS reached FROM uidentities
    UNION
    SELECT r.uuid, b.uuid
    FROM reachable r JOIN signs a ON a.uuid = reached JOIN signs b USING (kind, sign)
), clusters AS (
    SELECT uuid, min(reached) AS person FROM reachable GROUP BY uuid
), persons AS (
    SELECT person, arg_min(name, uuid) AS name, arg_min(email, uuid) AS email,
           arg_min(is_bot, uuid) AS is_bot, count(*) AS members
    FROM uidentities JOIN clusters USING (uuid)
    GROUP BY person
), accounts AS (
    SELECT person, count(*) FILTER (WHERE family = 'scm') AS scm_accounts,
           count(*) FILTER (WHERE family = 'scr') AS scr_accounts
    FROM clusters LEFT JOIN people_uidentities USING (uuid)
    GROUP BY person
), periods AS (
    SELECT DISTINCT * EXCLUDE (uuid), coalesce(start_date < end_date, false) AS proper
    FROM enrollments JOIN clusters USING (uuid)
), openings AS (
    SELECT person, organization_id, start_date AS opening
    FROM periods p
    WHERE proper AND NOT EXISTS (
        FROM periods e
        WHERE e.person = p.person AND e.organization_id IS NOT DISTINCT FROM p.organization_id
          AND e.start_date < p.start_date AND p.start_date <= e.end_date)
), united AS (
    SELECT person, organization_id, min(organization_name) AS organization_name,
           min(start_date) AS start_date, max(end_date) AS end_date
    FROM (
        SELECT *, (
            SELECT max(opening) FROM openings o
            WHERE o.person = p.person AND o.organization_id IS NOT DISTINCT FROM p.organization_id
              AND opening <= start_date) AS opening
        FROM periods p WHERE proper)
    GROUP BY person, organization_id, opening
    UNION ALL BY NAME
    SELECT * EXCLUDE (proper) FROM periods WHERE NOT proper
)
SELECT * RENAME (person AS uuid)
FROM (FROM persons JOIN accounts USING (person) LEFT JOIN united USING (person))
