"""Sales models, incremental loads and data quality checks on Apache Spark."""

__version__ = "0.1.0"
