"""Data quality checks on the sources, and reports on rows excluded from dashboards."""
