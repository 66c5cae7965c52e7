"""Streaming aggregations that accept arbitrarily late ticks.

Without a watermark, Spark would have to retain state for every window indefinitely. These queries are
stateless instead: each batch appends partial aggregates, which are merged on read.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import MINUTE, utc_date
from tickloom.operators.metrics import (
    as_metrics,
    sliding_totals,
    sum_totals,
    window_totals,
)
from tickloom.operators.sessions import (
    MAX_SESSION_GAP,
    SESSION_SCHEMA,
    join_sessions,
    build_partial_sessions,
)
from tickloom.schemas import TICK_SCHEMA, WINDOW_TOTALS_SCHEMA
from tickloom.sources.partials import PartialLog
from tickloom.streaming.runner import Output


class SlidingMetrics:
    """A table of metrics over sliding windows with duration ``length`` and slide interval ``step``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = 5 * MINUTE,
        step: timedelta = MINUTE,
    ):
        self._table = PartialLog(
            spark, path, WINDOW_TOTALS_SCHEMA, "window_start", sum_totals
        )
        self._length = length
        self._step = step

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that aggregates a tick stream into the windows."""
        return Output(
            "sliding_metrics",
            ticks.select(*TICK_SCHEMA.names),
            self._write,
            [self._table],
            single_pass=True,
        )

    def read(self) -> DataFrame:
        """Return the metrics for all windows, including open ones."""
        return as_metrics(sliding_totals(self._table.read(), self._length, self._step))

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(window_totals(batch, length=self._step), batch_id)


class ActivitySessions:
    """Trading activity sessions per symbol. A late tick may extend an existing session or merge two.

    Partial sessions are merged within each date first. Only those near midnight are then merged across dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_pause: timedelta = MAX_SESSION_GAP
    ):
        merge_by_date = partial(
            join_sessions, max_pause=max_pause, within=[utc_date("first_time")]
        )
        self._table = PartialLog(
            spark, path, SESSION_SCHEMA, "first_time", merge_by_date
        )
        self._max_pause = max_pause

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that sessionizes a tick stream."""
        return Output(
            "activity_sessions",
            ticks.select(*TICK_SCHEMA.names),
            self._write,
            [self._table],
            single_pass=True,
        )

    def read(self) -> DataFrame:
        """Return all sessions, including those that may still be open."""
        padded_start = col("first_time") - self._max_pause
        padded_end = col("last_time") + self._max_pause
        near_midnight = padded_start.cast("date") != padded_end.cast("date")
        sessions = self._table.read()
        return sessions.filter(~near_midnight).unionByName(
            join_sessions(sessions.filter(near_midnight), self._max_pause)
        )

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(build_partial_sessions(batch, self._max_pause), batch_id)
