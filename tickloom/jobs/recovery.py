"""Jobs that reconcile stored tables after missed ticks, a lost checkpoint or late data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tickloom.functions.clock import time_literal, utc_date
from tickloom.functions.prices import (
    ALERT_THRESHOLD,
    mean_price,
    peak_deviation,
    meets_threshold,
)
from tickloom.operators.metrics import (
    MEASURES,
    WINDOW_KEY,
    merge_aggregates,
    window_totals,
)
from tickloom.operators.revisions import current_metrics, metrics_to_totals
from tickloom.operators.wire import accepted_ticks, rejected_records, validate_records
from tickloom.plans.ranking import numbered
from tickloom.plans.scratch import checkpoint_frame, stage_as_parquet
from tickloom.schemas import (
    DOUBLE,
    TABLE_SCHEMAS,
    STRING,
    TICK_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
)
from tickloom.sources.logs import AppendLog
from tickloom.sources.store import MarketStore
from tickloom.sources.versioned import LoadId, VersionedTable, totals_table


class MetricsTable:
    """A current metrics table that merges each incremental load of ticks exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = totals_table(
            spark, path, avg_price=DOUBLE, last_load=STRING, last_action=STRING
        )

    def start_from(self, metrics_log: DataFrame) -> None:
        """Overwrite the table with the current revision of each window in ``metrics_log``."""
        audit_cols = {"last_load": lit(None), "last_action": lit(None)}
        self._table.replace(
            metrics_to_totals(current_metrics(metrics_log)).withColumns(audit_cols)
        )

    def merge_ticks(self, ticks: DataFrame, load: str) -> None:
        """Merge ticks that are not yet included in the totals. A previously merged ``load`` is skipped."""
        insert_cols = {
            "avg_price": mean_price(),
            "last_load": lit(load),
            "last_action": lit("inserted"),
        }
        self._table.merge(
            window_totals(ticks).withColumns(insert_cols),
            partial(_merge_load, load),
            LoadId(load),
        )

    def read(self, load: str) -> DataFrame:
        """Return the metrics with the merge action of the latest ``load``: ``kept``, ``inserted`` or ``updated``."""
        action = when(col("last_load") == load, col("last_action")).otherwise("kept")
        return self._table.read().select(
            *WINDOW_KEY, *MEASURES, action.alias("merge_action")
        )


def _merge_load(load: str, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge the totals of windows present in both inputs and mark them ``updated``. Other windows are unchanged."""
    update_cols = {
        "avg_price": mean_price(),
        "last_load": lit(load),
        "last_action": lit("updated"),
    }
    return (
        stored.unionByName(new)
        .groupBy(*WINDOW_KEY, "window_end")
        .agg(
            *merge_aggregates(),
            *(F.max(name).alias(name) for name in update_cols),
            (count("*") > 1).alias("on_both")
        )
        .withColumns(
            {
                name: when(col("on_both"), value).otherwise(col(name))
                for name, value in update_cols.items()
            }
        )
    )


def tick_table(spark: SparkSession, path: str) -> AppendLog:
    """Return an append-only table of ticks with unique ids."""
    return AppendLog(spark, path, TABLE_SCHEMAS["stock_ticks"])


def merge_replayed_ticks(
    records: DataFrame, target: AppendLog, quarantine: AppendLog
) -> DataFrame:
    """Deduplicate replayed ticks and insert those missing from ``target`` with new ids.

    Returns, per symbol and date, the target's row counts before and after the merge and the number of
    replayed ticks inserted and skipped.
    """
    stored = target.read()
    validated = stage_as_parquet(validate_records(records))
    quarantine.append(
        rejected_records(validated).join(
            quarantine.read(), "record_offset", "left_anti"
        )
    )
    replayed_ticks = accepted_ticks(validated)
    min_time, max_time = replayed_ticks.agg(
        F.min("event_time"), F.max("event_time")
    ).first()
    if min_time is not None:
        in_time_range = col("event_time").between(
            time_literal(min_time), time_literal(max_time)
        )
        missing_ticks = _find_missing_ticks(
            replayed_ticks, stored.filter(in_time_range)
        )
        target.append(_assign_new_ids(missing_ticks, stored))

    counts = (
        _count_by_day(replayed_ticks, "offered")
        .unionByName(_count_by_day(stored, "rows_before"), allowMissingColumns=True)
        .unionByName(
            _count_by_day(target.read(), "rows_after"), allowMissingColumns=True
        )
    )
    rows_before = F.sum("rows_before")
    rows_after = F.sum("rows_after")
    return (
        counts.fillna(0)
        .groupBy("symbol", "trade_date")
        .agg(
            rows_before.alias("rows_before"),
            (rows_after - rows_before).alias("inserted"),
            (F.sum("offered") - (rows_after - rows_before)).alias("skipped"),
            rows_after.alias("rows_after"),
        )
    )


def _find_missing_ticks(replayed_ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct replayed ticks missing from ``stored``, each with its earliest offset.

    A single aggregation over the union replaces a distinct and an anti-join, and combines duplicates
    before the shuffle.
    """
    return (
        replayed_ticks.unionByName(stored, allowMissingColumns=True)
        .groupBy(*TICK_SCHEMA.names)
        .agg(
            F.min("record_offset").alias("record_offset"),
            count("id").alias("stored_copies"),
        )
        .filter(col("stored_copies") == 0)
        .drop("stored_copies")
    )


def _assign_new_ids(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign sequential ids in offset order, starting after the highest stored id."""
    (max_id,) = stored.agg(greatest(F.max("id"), lit(0))).first()
    return numbered(ticks, ["record_offset"]).withColumn("id", col("row_no") + max_id)


def _count_by_day(ticks: DataFrame, count_col: str) -> DataFrame:
    return ticks.groupBy("symbol", utc_date("event_time").alias("trade_date")).agg(
        count("*").alias(count_col)
    )


def write_latest_revisions(store: MarketStore, path: str) -> VersionedTable:
    """Overwrite the totals table at ``path`` with the store's latest revision of each window, ready for repair."""
    _, metrics_log, _ = store.serving_tables()
    table = totals_table(metrics_log.sparkSession, path)
    table.replace(current_metrics(metrics_log, "price_sum"))
    return table


def repair_late_windows(
    table: VersionedTable, ticks: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Recompute and upsert windows whose stored tick count is lower than their count in ``ticks``.

    Returns the repaired windows with ``dropped_ticks`` and their anomaly flags before and after the repair.
    """
    is_anomaly = meets_threshold(peak_deviation(), threshold)
    stored_windows = table.read().select(
        *WINDOW_KEY, col("tick_count").alias("counted"), is_anomaly.alias("was_anomaly")
    )
    repaired_windows = checkpoint_frame(
        window_totals(ticks)
        .join(stored_windows, WINDOW_KEY, "left")
        .fillna({"counted": 0, "was_anomaly": False})
        .withColumn("dropped_ticks", col("tick_count") - col("counted"))
        .filter(col("dropped_ticks") > 0)
    )
    table.upsert(repaired_windows.select(*WINDOW_TOTALS_SCHEMA.names), WINDOW_KEY)
    return repaired_windows.withColumn("avg_price", mean_price()).select(
        *WINDOW_KEY,
        "dropped_ticks",
        *MEASURES,
        "was_anomaly",
        is_anomaly.alias("is_anomaly")
    )
