"""Queries that serve a dashboard from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audience, history
from tickloom.sources.tables import read_table

EXAMPLE_SYMBOL = "vorlan"


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the response to each logged history request from the metrics log as of the request time.

    One row per request and returned revision, for auditing what users were shown.
    """
    return history.answer_history_requests(
        read_table(spark, data_dir, "history_requests"),
        read_table(spark, data_dir, "stock_metrics"),
    )


def watchlist_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily digest of the alerts on each watchlist's symbols.

    One row per watchlist and date with an alert. Repeated alerts for the same window are deduplicated.
    """
    return audience.watchlist_alert_digest(
        read_table(spark, data_dir, "watchlists"),
        read_table(spark, data_dir, "stock_anomalies"),
    )


def unserved_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that appear in watchlists or history requests but have no metrics.

    One row per symbol with its demand, for deciding what to add to the polling list.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("watchlists", "history_requests", "stock_metrics")
    )
    return audience.unserved_symbols(*tables)
