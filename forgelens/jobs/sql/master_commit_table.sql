WITH branches AS (SELECT * FROM branches WHERE name = 'master')
SELECT * FROM $commit_table
