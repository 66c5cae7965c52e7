"""Queries that compute window metrics or read their revision log."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, metrics, revisions
from tickloom.sources.tables import read_table


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute price and volume metrics per symbol over all stored ticks.

    One row per symbol and minute with a tick. The mean is not volume-weighted, and ticks are not deduplicated.
    """
    return metrics.window_metrics(read_table(spark, data_dir, "stock_ticks"))


def rolling_tick_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol metrics over a trailing five-minute window for every tick.

    One row per tick. The window frame ends at the tick's timestamp and includes all ticks with that timestamp.
    """
    return bars.rolling_tick_metrics(read_table(spark, data_dir, "stock_ticks"))


def metric_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged revision's validity interval, and whether it grew, repeated or reset its window.

    One row per revision. A ``repeat`` is a retried write, and a ``reset`` means that the writer lost its state.
    """
    return revisions.revision_history(read_table(spark, data_dir, "stock_metrics"))


def rollup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current minute metrics to hourly, daily and all-time grains.

    One row per symbol, grain and period. Only each window's latest revision is used, weighted by its tick count.
    """
    return revisions.rollup_metrics(read_table(spark, data_dir, "stock_metrics"))


def window_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per hour, how long after a window ends its metrics stop changing.

    One row per hour and delay, with the fraction of windows that were final by then.
    """
    return revisions.window_settling(read_table(spark, data_dir, "stock_metrics"))
