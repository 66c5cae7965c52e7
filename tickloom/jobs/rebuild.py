"""Jobs that rebuild the market store, the current metrics table and the tick archive."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.functions.clock import utc_date
from tickloom.functions.prices import ALERT_THRESHOLD
from tickloom.operators.metrics import window_totals, with_delivery
from tickloom.operators.revisions import current_metrics
from tickloom.operators.wire import validate_records
from tickloom.schemas import DATE, LONG, METRIC_SCHEMA, TICK_SCHEMA, build_schema
from tickloom.sources.store import MarketStore
from tickloom.sources.versioned import SMALL_PARTITION_COUNT, VersionedTable

_CURRENT_METRICS_SCHEMA = build_schema(
    METRIC_SCHEMA[:3], build_schema(id=LONG), METRIC_SCHEMA[3:], revisions=LONG
)
_ARCHIVE_SCHEMA = build_schema(
    build_schema(id=LONG, trade_date=DATE), TICK_SCHEMA, copies=LONG
)


def backfill_market_store(
    records: DataFrame, path: str, threshold: float = ALERT_THRESHOLD
) -> MarketStore:
    """Rebuild the store at ``path`` from all retained records, including late-arriving ticks.

    Each window gets one metrics row and at most one alert. Readers that use :meth:`MarketStore.open`
    switch to all the new tables atomically.
    """
    spark = records.sparkSession
    with MarketStore.rebuild(spark, path) as store:
        store.add_records(validate_records(records), batch_id=0)
        totals = window_totals(
            store.ticks.read(), F.max("received_at").alias("received_at")
        )
        store.add_revisions(with_delivery(totals), batch_id=0)
        store.add_alerts(store.metrics.read(), batch_id=0, threshold=threshold)
    return MarketStore.open(spark, path)


def current_metrics_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the current metrics table, with one row per window, partitioned by date."""
    return VersionedTable(
        spark, path, _CURRENT_METRICS_SCHEMA, utc_date("window_start")
    )


def compact_metrics(metrics_log: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table at ``path`` with the current revision of each window. The log is not modified."""
    table = current_metrics_table(metrics_log.sparkSession, path)
    table.replace(current_metrics(metrics_log))
    return table


def archive_ticks(
    ticks: DataFrame, path: str, dates: Collection[date] | None = None
) -> None:
    """Write deduplicated ticks partitioned by date, keeping each tick's lowest id and occurrence count.

    Only the date partitions being written are overwritten.

    Args:
        dates: The dates to archive; defaults to all dates in ``ticks``.
    """
    dated_ticks = ticks.withColumn("trade_date", utc_date("event_time"))
    if dates is None:
        date_count = dated_ticks.select("trade_date").distinct().count()
    else:
        dated_ticks = dated_ticks.filter(col("trade_date").isin(list(dates)))
        date_count = len(dates)
    deduplicated = dated_ticks.groupBy("trade_date", *TICK_SCHEMA.names).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    if date_count > SMALL_PARTITION_COUNT:
        deduplicated = deduplicated.hint("rebalance", "trade_date")
    writer = deduplicated.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("trade_date").parquet(str(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the tick archive. Filtering on ``trade_date`` enables partition pruning."""
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .parquet(str(path))
        .select(*_ARCHIVE_SCHEMA.names)
    )
