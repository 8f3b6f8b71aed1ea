SELECT * FROM $commit_table WHERE bot IS DISTINCT FROM 1
