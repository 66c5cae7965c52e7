"""Queries that run a job to rebuild, compact or repair a table, and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import DAY, HOUR, period_start, utc_date
from tickloom.jobs import housekeeping, rebuild, recovery
from tickloom.operators import wire
from tickloom.plans.scratch import scratch_path, stage_as_parquet
from tickloom.schemas import METRIC_SCHEMA, TICK_SCHEMA
from tickloom.sources.tables import read_table
from tickloom.streaming.market import metrics_output


def backfill_market_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the topic's retained records, and return each window with its alert score.

    One row per window. Batch jobs have no watermark, so late ticks are included.
    """
    store = rebuild.backfill_market_store(
        read_table(spark, data_dir, "tick_records"), scratch_path(spark, "store")
    )
    alerts_df = store.alerts.read().select(
        "symbol", col("event_time").alias("window_end"), "pct_deviation"
    )
    return (
        store.metrics.read()
        .join(alerts_df, ["symbol", "window_end"], "left")
        .select(*METRIC_SCHEMA.names, "pct_deviation")
    )


def current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the metrics log into a table with the latest revision of each window.

    The last write wins, even if an earlier revision counted more ticks. The log is not modified.
    """
    return rebuild.compact_metrics(
        read_table(spark, data_dir, "stock_metrics"), scratch_path(spark, "metrics")
    ).read()


def archive_ticks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ticks and archive them, partitioned by trading date.

    One row per distinct symbol, price, volume and time, with its minimum id and occurrence count.
    """
    path = scratch_path(spark, "archive")
    rebuild.archive_ticks(read_table(spark, data_dir, "stock_ticks"), path)
    return rebuild.read_archive(spark, path)


def merge_ticks_into_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored ticks into the current metrics as a single new load.

    One row per window of the merged table: ``kept``, ``inserted`` or ``updated``. This brings the table up to
    date after the streaming job has missed ticks.
    """
    table = recovery.MetricsTable(spark, scratch_path(spark, "metrics"))
    table.start_from(read_table(spark, data_dir, "stock_metrics"))
    table.merge_ticks(read_table(spark, data_dir, "stock_ticks"), load="stored_ticks")
    return table.read(load="stored_ticks")
