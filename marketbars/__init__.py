"""A daily stock price warehouse on Apache Spark: ingestion, a star schema and analytics."""

__version__ = "0.1.0"
