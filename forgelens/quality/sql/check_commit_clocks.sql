SELECT id, repository_id, concat_ws(',',
    if(author_date IS NULL OR commit_date IS NULL, 'no_date', NULL),
    if(author_date_tz IS NULL OR commit_date_tz IS NULL, 'no_offset', NULL),
    if(NOT list_has_all(generate_series(-43200, 50400, 900), [author_date_tz, commit_date_tz]),
       'odd_offset', NULL),
    if(least(author_date, commit_date) < TIMESTAMP '1971-01-01', 'unset_clock', NULL),
    if(epoch(commit_date) - commit_date_tz < epoch(author_date) - author_date_tz,
       'landed_before_written', NULL)) AS problems
FROM scmlog
WHERE problems != ''
