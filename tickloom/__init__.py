"""Market tick ingestion, metrics, alerts and analytics on Apache Spark."""

__version__ = "0.2.0"
