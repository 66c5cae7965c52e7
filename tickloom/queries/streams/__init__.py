"""Queries that run a streaming job over a table and return its stored output.

Jobs that are sensitive to micro-batch boundaries consume the topic in one-hour batches.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.publish import unusable_response_log
from tickloom.operators.wire import valid_ticks
from tickloom.plans.scratch import scratch_path
from tickloom.queries.serving import EXAMPLE_SYMBOL
from tickloom.schemas import ALERT_SCHEMA, METRIC_SCHEMA, TICK_SCHEMA
from tickloom.sources.database import (
    DatabaseSettings,
    MarketDatabase,
    embedded_database_url,
)
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming import backlog, market, panels, quotes, vendor, windows
from tickloom.streaming.derived import DerivedTable
from tickloom.streaming.runner import Output, StreamSettings, run_job, started_job


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of stored ticks over five-minute windows that slide every minute.

    Returns one row per symbol and window. Each tick counts toward five windows, however late it arrives.
    """
    metrics = backlog.SlidingMetrics(spark, scratch_path(spark, "metrics"))
    _process_backlog(metrics.output(stream_table(spark, data_dir, "stock_ticks")))
    return metrics.read()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's tick stream, starting a new session after a gap of more than 30 seconds.

    Returns one row per session. The result is independent of tick arrival order.
    """
    sessions = backlog.ActivitySessions(spark, scratch_path(spark, "sessions"))
    _process_backlog(sessions.output(stream_table(spark, data_dir, "stock_ticks")))
    return sessions.read()


def stream_quote_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream of vendor quotes against the tick stream.

    Returns one row per quote, with the latest tick in the minute before it was fetched and a 3% deviation flag.
    """
    checks = quotes.QuoteChecks(spark, scratch_path(spark, "checks"))
    _process_backlog(
        checks.output(
            *(
                stream_table(spark, data_dir, name)
                for name in ("candle_responses", "stock_ticks")
            )
        )
    )
    return checks.read()


def _get_database(spark: SparkSession) -> MarketDatabase:
    return MarketDatabase(
        spark,
        DatabaseSettings.from_session(spark, default_url=embedded_database_url(spark)),
    )


def _read_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_records")


def _process_backlog(*outputs: Output) -> None:
    run_job(
        StreamSettings(scratch_path(outputs[0].rows.sparkSession, "checkpoints")),
        *outputs
    )
