"""Jobs that build, export, publish, refresh and import individual tables."""
