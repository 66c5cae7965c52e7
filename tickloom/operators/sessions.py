"""Sessionization of each symbol's ticks by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from tickloom.functions.clock import SECOND, period_start, utc_date
from tickloom.operators.metrics import tick_aggregates
from tickloom.schemas import LONG, PRICE, STRING, TIMESTAMP_NTZ, build_schema

MAX_SESSION_GAP = 30 * SECOND
SESSION_SCHEMA = build_schema(
    symbol=STRING,
    first_time=TIMESTAMP_NTZ,
    last_time=TIMESTAMP_NTZ,
    min_price=PRICE,
    max_price=PRICE,
    total_volume=LONG,
    tick_count=LONG,
)


def build_partial_sessions(
    ticks: DataFrame, max_pause: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Aggregate ticks into one partial session per symbol, date and ``max_pause`` bucket.

    A bucket is too short to contain a gap that would end a session.
    """
    return (
        ticks.groupBy(
            "symbol", utc_date("event_time"), period_start("event_time", max_pause)
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *tick_aggregates()
        )
        .select(*SESSION_SCHEMA.names)
    )


def join_sessions(
    pieces: DataFrame,
    max_pause: timedelta = MAX_SESSION_GAP,
    within: Sequence[Column] = (),
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``max_pause`` apart, per symbol and ``within`` key."""
    scoped = pieces.withColumn("scope", struct("symbol", *within))
    scope_window = Window.partitionBy("scope").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        scope_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scoped.withColumn(
            "starts_session", col("first_time") > max_previous_end + max_pause
        )
        .withColumn("session", count_if("starts_session").over(scope_window))
        .groupBy("scope", "symbol", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("tick_count").alias("tick_count"),
        )
        .select(*SESSION_SCHEMA.names)
    )
