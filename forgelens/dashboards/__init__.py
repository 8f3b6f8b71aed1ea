"""End-to-end dashboard pipelines, from sources to exports and stored documents."""
