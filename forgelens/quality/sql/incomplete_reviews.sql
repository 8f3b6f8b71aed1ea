SELECT id, review, concat_ws(',',
    if(review IS NULL, 'review', NULL),
    if(summary IS NULL, 'summary', NULL),
    if(submitter IS NULL, 'submitter', NULL),
    if(status IS NULL, 'status', NULL),
    if(uuid IS NULL, 'uuid', NULL),
    if(branch IS NULL, 'branch', NULL),
    if(url IS NULL, 'url', NULL),
    if(githash IS NULL, 'githash', NULL),
    if(project IS NULL, 'project', NULL),
    if(opened IS NULL, 'opened', NULL),
    if(closed IS NULL, 'closed', NULL),
    if(timeopen IS NULL, 'timeopen', NULL),
    if(patchsets IS NULL, 'patchsets', NULL),
    if(name IS NULL, 'name', NULL),
    if(bot IS NULL, 'bot', NULL)) AS missing
FROM $review_table
WHERE missing != ''
