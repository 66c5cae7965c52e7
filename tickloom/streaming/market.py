"""The market job, which consumes wire records and writes ticks, metric revisions and price alerts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tickloom.functions.clock import MINUTE
from tickloom.functions.prices import ALERT_THRESHOLD
from tickloom.operators.metrics import MEASURES, WINDOW_KEY, window_totals
from tickloom.operators.revisions import current_metrics
from tickloom.operators.wire import validate_records
from tickloom.sources.store import MarketStore
from tickloom.sources.topics import Topic
from tickloom.streaming.following import follow_logs
from tickloom.streaming.runner import Output, StreamSettings
from tickloom.streaming.windows import ALLOWED_LATENESS, running_totals

# An empty micro-batch would only evict closed windows from the state store, which the next batch does anyway.
_DISABLE_EMPTY_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def ticks_output(records: DataFrame, store: MarketStore) -> Output:
    """Return an output that stores all valid ticks, regardless of lateness, and quarantines invalid records."""
    sinks = [store.ticks, store.rejected_records]
    return Output(
        "ticks", validate_records(records), store.add_records, sinks, single_pass=True
    )


def metrics_output(
    ticks: DataFrame,
    store: MarketStore,
    lateness: timedelta = ALLOWED_LATENESS,
    threshold: float | None = ALERT_THRESHOLD,
) -> Output:
    """Return an output that appends a revision per updated window and an alert per anomalous revision.

    Both come from a single stateful aggregation. Alerts are never retracted; set ``threshold`` to ``None``
    to disable them.
    """

    def write_batch(revisions: DataFrame, batch_id: int) -> None:
        if store.metrics.has(batch_id):
            # An earlier attempt already wrote this batch, but Spark only commits its state if it is evaluated.
            revisions.write.format("noop").mode("append").save()
        else:
            store.add_revisions(revisions, batch_id)
        if threshold is not None and store.metrics.has(batch_id):
            store.add_alerts(
                store.metrics.read(batch_id).drop("created_at"), batch_id, threshold
            )

    totals = running_totals(ticks, lateness)
    return Output(
        "metrics",
        totals,
        write_batch,
        [store.metrics],
        "update",
        single_pass=True,
        defaults=_DISABLE_EMPTY_BATCHES_CONF,
    )


def run_market_job(
    topic: Topic,
    store: MarketStore,
    settings: StreamSettings,
    from_newest: bool = False,
    lateness: timedelta = ALLOWED_LATENESS,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Start or resume the job and block until it terminates. A failure in any output stops the whole job.

    Metrics are computed from the stored ticks rather than the topic, so each record is fetched and decoded
    only once, and no window can include a tick that is missing from the store.

    Args:
        from_newest: Whether the first run starts from the topic's latest offsets. Subsequent runs always
            resume from the saved offsets.
    """
    read_records = (
        partial(topic.follow, settings.checkpoints) if from_newest else topic.stream
    )
    follow_logs(
        settings,
        ticks=lambda scan: [ticks_output(read_records(scan), store)],
        metrics=lambda scan: [
            metrics_output(scan(store.ticks), store, lateness, threshold)
        ],
    )


def summarize_store(store: MarketStore) -> DataFrame:
    """Return the tick, revision and alert counts and the latest metrics for each window with stored ticks."""
    ticks, metrics, alerts = store.serving_tables()
    tick_counts = window_totals(ticks).select(
        *WINDOW_KEY, col("tick_count").alias("stored_ticks")
    )
    alert_counts = alerts.groupBy(
        "symbol", (col("event_time") - MINUTE).alias("window_start")
    ).agg(count("*").alias("alerts"))
    return (
        tick_counts.join(current_metrics(metrics), WINDOW_KEY, "left")
        .join(alert_counts, WINDOW_KEY, "left")
        .fillna(0, ["revisions", "alerts"])
        .select(*WINDOW_KEY, "stored_ticks", "revisions", "alerts", *MEASURES)
    )
