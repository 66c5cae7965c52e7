"""The vendor pipeline, which converts landed responses to wire records and derives metrics and alerts from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.prices import ALERT_THRESHOLD, peak_deviation, meets_threshold
from tickloom.jobs.publish import publish_candle_ticks
from tickloom.operators.metrics import (
    WINDOW_KEY,
    as_metrics,
    sum_totals,
    window_totals,
    with_delivery,
)
from tickloom.operators.wire import valid_ticks
from tickloom.schemas import TIMESTAMP_NTZ, WINDOW_TOTALS_SCHEMA, build_schema
from tickloom.sources.logs import AppendLog
from tickloom.sources.partials import PartialLog
from tickloom.sources.store import MarketStore
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import Output


def candle_publisher_output(
    responses: DataFrame,
    topic: Topic,
    report_log: AppendLog,
    watchlists: DataFrame | None = None,
) -> Output:
    """Return an output that publishes the latest candle of each valid response and reports invalid responses."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_candle_ticks(batch, watchlists, topic, report_log, batch_id)

    return Output(
        "candle_publisher",
        responses,
        write_batch,
        [topic, report_log],
        single_pass=True,
    )


class CandleMetrics:
    """One-minute metrics and alerts for a candle topic.

    A vendor may return the same candle days later, so late ticks are never dropped.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = ALERT_THRESHOLD
    ):
        schema = build_schema(WINDOW_TOTALS_SCHEMA, received_at=TIMESTAMP_NTZ)
        self._totals = PartialLog(
            spark, f"{path}/totals", schema, "window_start", _merge_window_totals
        )
        self._store = MarketStore(spark, path)
        self._threshold = threshold

    def output(self, records: DataFrame) -> Output:
        """Return an output that updates metrics from wire records and alerts on each anomalous updated window."""
        return Output(
            "candle_metrics",
            valid_ticks(records),
            self._write,
            [self._totals],
            single_pass=True,
        )

    def metrics(self) -> DataFrame:
        """Return the current metrics for each window, with an ``is_anomaly`` flag."""
        return as_metrics(
            self._totals.read(),
            meets_threshold(peak_deviation(), self._threshold).alias("is_anomaly"),
        )

    def alerts(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._store.alerts.read()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.add(
            window_totals(batch, F.max("received_at").alias("received_at")), batch_id
        )
        windows = self._totals.read_batch(batch_id).select(*WINDOW_KEY)
        partial_totals = self._totals.read_around(windows.select("window_start")).join(
            windows, WINDOW_KEY, "left_semi"
        )
        self._store.add_alerts(
            with_delivery(_merge_window_totals(partial_totals)),
            batch_id,
            self._threshold,
        )


def _merge_window_totals(parts: DataFrame) -> DataFrame:
    return sum_totals(parts, F.max("received_at").alias("received_at"))
