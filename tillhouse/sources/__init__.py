"""Data sources and sinks: input directories, the warehouse, scratch storage and databases."""
