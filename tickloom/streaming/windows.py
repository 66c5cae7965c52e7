"""Watermarked one-minute tumbling windows over the tick stream.

The watermark is the maximum event time across all earlier batches and symbols, including future
timestamps, minus the allowed lateness. A tick is dropped if its window ends at or before the watermark,
and Spark evicts the state of those windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_seconds,
    window,
)

from tickloom.functions.clock import (
    MINUTE,
    SECOND,
    epoch_seconds,
    period_start,
    time_literal,
)
from tickloom.operators.metrics import (
    WINDOW_KEY,
    as_metrics,
    sum_totals,
    tick_aggregates,
    window_totals,
    with_delivery,
)
from tickloom.schemas import (
    LONG,
    TICK_SCHEMA,
    TIMESTAMP_NTZ,
    WINDOW_TOTALS_SCHEMA,
    build_schema,
)
from tickloom.sources.logs import AppendLog
from tickloom.sources.partials import PartialLog
from tickloom.streaming.runner import Output

ALLOWED_LATENESS = 2 * MINUTE

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_LATE_TICK_SCHEMA = build_schema(
    build_schema(record_offset=LONG),
    TICK_SCHEMA,
    delivery=TIMESTAMP_NTZ,
    newest_seen=TIMESTAMP_NTZ,
)


def running_totals(
    ticks: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the running totals for each open window, with the ``delivery`` of its last received tick."""
    totals = _group_by_watermarked_window(ticks, lateness).agg(
        *tick_aggregates(), F.max("received_at").alias("received_at")
    )
    totals_with_end = totals.drop("window").withColumn(
        "window_end", col("window_start") + MINUTE
    )
    return with_delivery(totals_with_end).select(
        "delivery", *WINDOW_TOTALS_SCHEMA.names
    )


class ClosedWindows:
    """An append-only table where each window is written once, after the watermark closes it."""

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        self._log = AppendLog(spark, path, WINDOW_TOTALS_SCHEMA)
        self._lateness = lateness

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that appends the windows of a tick stream as they close."""
        return Output(
            "closed_windows",
            running_totals(ticks, self._lateness),
            self._log.append,
            [self._log],
        )

    def read(self) -> DataFrame:
        """Return the metrics for closed windows."""
        return as_metrics(self._log.read())


class DeduplicatedMetrics:
    """A table of current metrics over ticks deduplicated within and across batches.

    ``dropDuplicates`` would shuffle all duplicates of a tick to one task. An aggregation combines them
    map-side first, and treats a tick as new if it has appeared in only one batch. The state holds every
    distinct tick in the open windows, so it is kept on disk in RocksDB.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        self._table = PartialLog(
            spark, path, WINDOW_TOTALS_SCHEMA, "window_start", sum_totals
        )
        self._lateness = lateness

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that deduplicates a tick stream and aggregates the new ticks."""
        timestamped_ticks = ticks.withColumn("batch_time", current_timestamp())
        is_new = F.min("batch_time") == F.max("batch_time")
        distinct_ticks = _group_by_watermarked_window(
            timestamped_ticks, self._lateness, "price", "volume", "event_time"
        ).agg(is_new.alias("is_new"))
        new_ticks = distinct_ticks.filter("is_new").select(*TICK_SCHEMA.names)
        return Output(
            "deduplicated_metrics",
            new_ticks,
            self._write,
            [self._table],
            mode="update",
            defaults=_ROCKSDB_STATE_STORE_CONF,
        )

    def read(self) -> DataFrame:
        """Return the metrics for all windows, including open ones."""
        return as_metrics(self._table.read())

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(window_totals(batch), batch_id)


class LateTicks:
    """A side table of the ticks dropped by the watermark, for which Spark only reports a count.

    The watermark is tracked in a small auxiliary table holding the maximum event time as of each batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        self._ticks = AppendLog(spark, f"{path}/ticks", _LATE_TICK_SCHEMA)
        self._marks = AppendLog(
            spark, f"{path}/newest_seen", build_schema(event_time=TIMESTAMP_NTZ)
        )
        self._lateness = lateness

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that routes late ticks to the side table."""
        return Output("late_ticks", ticks, self._write, [self._marks])

    def read(self) -> DataFrame:
        """Return the late ticks, each with its ``delivery`` and the maximum event time of earlier batches."""
        return self._ticks.read().select(*_LATE_TICK_SCHEMA.names)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        max_event_time = F.max("event_time")
        prev_batch_id = next(filter(self._marks.has, reversed(range(batch_id))), None)
        if prev_batch_id is not None:
            prev_max_time = time_literal(
                self._marks.read(prev_batch_id).first()["event_time"]
            )
            is_late = (
                period_start("event_time", MINUTE) + MINUTE
                <= prev_max_time - self._lateness
            )
            late_ticks = (
                batch.withColumn("is_late", is_late)
                .filter("is_late")
                .withColumn("newest_seen", prev_max_time)
            )
            self._ticks.append(with_delivery(late_ticks), batch_id)
            max_event_time = greatest(max_event_time, prev_max_time)
        self._marks.append(batch.agg(max_event_time.alias("event_time")), batch_id)


def _group_by_watermarked_window(
    ticks: DataFrame, lateness: timedelta, *keys: str
) -> GroupedData:
    """Group by symbol, one-minute window and ``keys``, with a watermark to evict closed groups."""
    # Watermarks require a timezone-aware timestamp and start at the epoch, so clamp earlier event times to it.
    watermark_time = timestamp_seconds(greatest(epoch_seconds("event_time"), lit(0)))
    return (
        ticks.withColumns(
            {
                "window_start": period_start("event_time", MINUTE),
                "clock": watermark_time,
            }
        )
        .withWatermark("clock", f"{lateness // SECOND} seconds")
        .groupBy(window("clock", "1 minute"), *WINDOW_KEY, *keys)
    )
