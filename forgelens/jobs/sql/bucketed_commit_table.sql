SELECT * FROM $commit_table
