"""Output sinks: stored tables, JSON exports and bulk-load batches for a search index."""
