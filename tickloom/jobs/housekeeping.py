"""Store maintenance jobs: compaction, retention and quarantine reprocessing.

Each job commits its log rewrite with a single rename, so it can be interrupted at any point and rerun. It deletes
only superseded directories written by the same log instance; :meth:`AppendLog.superseded_paths` lists the rest.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod

from tickloom.functions.clock import epoch, time_literal
from tickloom.functions.prices import mean_price
from tickloom.operators.metrics import merge_totals, window_totals
from tickloom.operators.repairs import repair_records
from tickloom.operators.wire import ACCEPTED
from tickloom.plans.scratch import stage_as_parquet
from tickloom.schemas import DATE, DOUBLE, INT, build_schema
from tickloom.sources.logs import AppendLog
from tickloom.sources.store import MarketStore
from tickloom.sources.versioned import LoadId, VersionedTable, totals_table

ROWS_PER_FILE = 2_000_000


def write_time() -> Column:
    """Return ``created_at``, defaulting to the epoch so rows without a write time count as the oldest."""
    return coalesce("created_at", epoch())


def compact_log(
    log: AppendLog, keep_from: date, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact batches written before ``keep_from`` into a few large files per date. Later batches are untouched.

    Streaming consumers of the log must have read those batches before their directories are deleted.
    """
    write_date = write_time().cast("date")
    batches = log.pieces(labels=())
    old_batches = set(batches) - set(log.pieces_with(write_date >= keep_from, batches))
    if old_batches:
        dates = [
            label
            for (label,) in log.read_pieces(old_batches)
            .select(write_date.cast("string"))
            .distinct()
            .collect()
        ]
        segments = old_batches | set(log.pieces(dates)) - set(log.pieces(labels=()))
        log.rewrite(
            segments,
            _repartition_by_day(
                log.read_pieces(segments, write_date.alias("day")), rows_per_file
            ),
            col("day"),
        )
    log.remove_own_superseded()


def _repartition_by_day(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Assign each ``day`` its own partitions, one per output file, and distribute its rows across them by hash."""
    partition_ranges, num_partitions = [], 0
    for day, row_count in df.groupBy("day").count().collect():
        partition_ranges.append((day, num_partitions, row_count // rows_per_file + 1))
        num_partitions += partition_ranges[-1][2]
    partition_ranges = df.sparkSession.createDataFrame(
        partition_ranges, build_schema(day=DATE, first_task=INT, tasks=INT)
    )
    partition_id = col("first_task") + pmod(F.hash(*df.columns), "tasks")
    return df.join(broadcast(partition_ranges), "day").repartitionById(
        num_partitions, partition_id
    )


def metrics_history(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of per-minute totals and mean prices for expired ticks."""
    return totals_table(spark, path, avg_price=DOUBLE)


def expire_ticks(log: AppendLog, history: VersionedTable, cutoff: datetime) -> None:
    """Roll up ticks before ``cutoff`` (a whole UTC minute) into ``history``, then remove them from the log.

    Each history commit records its cutoff and the last batch id it covers. This prevents double counting after an
    interruption between the two steps, even if new batches arrive or the next run uses a different cutoff. Log
    segments with no expired ticks are not rewritten.
    """
    if cutoff.second or cutoff.microsecond or cutoff.tzinfo:
        raise ValueError(
            f"The cutoff must be a whole minute without a zone, not {cutoff}"
        )
    latest_batch_id = log.newest_batch_id()
    is_aggregated = lit(False)
    last_covered_batch_id = -1
    for load in sorted(history.loads(), reverse=True):
        if load.sequence > last_covered_batch_id:
            is_aggregated |= _is_expired(
                datetime.fromisoformat(load.name), load.sequence
            )
            last_covered_batch_id = load.sequence
    should_expire = is_aggregated | _is_expired(cutoff, latest_batch_id)
    if segments := log.pieces_with(should_expire):
        ticks = log.read_pieces(segments)
        totals = _with_avg_price(
            window_totals(ticks.filter(should_expire & ~is_aggregated))
        )
        history.merge(
            totals,
            lambda stored, new: _with_avg_price(merge_totals(stored, new)),
            LoadId(cutoff.isoformat(), latest_batch_id),
        )
        log.rewrite(segments, ticks.filter(~should_expire), write_time().cast("date"))
    log.remove_own_superseded()


def _is_expired(cutoff: datetime, last_batch_id: int) -> Column:
    return (col("event_time") < time_literal(cutoff)) & (
        col("batch_id") <= last_batch_id
    )


def _with_avg_price(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_price", mean_price())


def recover_quarantine(store: MarketStore) -> None:
    """Move repairable quarantined records to the store's ticks, and update the ``verdict`` of the rest.

    Recovered ticks go to a separate log to avoid batch id collisions with the running stream. They are
    written before being removed from quarantine, and previously recovered ticks are skipped.
    """
    quarantine = store.rejected_records
    segments = store.rejected_records.pieces()
    revalidated = stage_as_parquet(
        repair_records(
            quarantine.read_pieces(segments, col("verdict").alias("old_verdict"))
        )
    )
    if not revalidated.filter(col("verdict") != col("old_verdict")).isEmpty():
        existing_keys = store.recovered_ticks.read().select(
            "record_offset", col("rejected_in").alias("batch_id")
        )
        new_ticks = revalidated.filter(col("verdict") == ACCEPTED).join(
            existing_keys, existing_keys.columns, "left_anti"
        )
        store.recovered_ticks.append(
            new_ticks.drop("created_at").withColumnRenamed("batch_id", "rejected_in")
        )
        quarantine.rewrite(
            segments,
            revalidated.filter(col("verdict") != ACCEPTED),
            write_time().cast("date"),
        )
    quarantine.remove_own_superseded()
