"""Incremental refresh of stored tables: scan the source and process only what changed."""
