"""Read-only data quality checks for completeness, freshness, keys and values."""
