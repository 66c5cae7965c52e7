"""Data quality checks on the stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quality
from tickloom.sources.tables import read_table


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag individual ticks whose price is invalid or a local outlier.

    One row per flagged tick: ``not_positive``, or an ``outlier`` that deviates 3% from the median of the five
    ticks on either side. These ticks cause most false alerts.
    """
    return quality.bad_prints(read_table(spark, data_dir, "stock_ticks"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks in which a symbol's price does not change.

    One row per run of at least five ticks. Checks that only count ticks cannot detect a stale feed.
    """
    return quality.frozen_price_runs(read_table(spark, data_dir, "stock_ticks"))


def detect_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes in a symbol's ticks, with the rest of the feed's activity during each.

    One row per symbol and gap within a date. A gap with no ``other_ticks`` indicates a feed-wide outage.
    """
    return quality.feed_gaps(read_table(spark, data_dir, "stock_ticks"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag and out-of-order arrival per symbol and date.

    Lag is measured from trade time to write time, in microseconds, and its quantiles are exact.
    """
    return quality.ingest_lag_profile(read_table(spark, data_dir, "stock_ticks"))


def find_malformed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed symbols whose ticks cannot match any watchlist.

    One row per lower-case, padded or empty variant, with the likely intended symbol.
    """
    return quality.stray_symbols(read_table(spark, data_dir, "stock_ticks"))
