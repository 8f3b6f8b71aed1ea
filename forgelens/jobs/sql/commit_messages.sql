SELECT id, message, hash FROM $master_commit_table
