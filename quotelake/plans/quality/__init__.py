"""Read-only data quality jobs for feeds and stored history."""
