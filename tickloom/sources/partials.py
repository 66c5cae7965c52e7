"""Merge-on-read tables that a stream appends to without rewriting existing data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickloom.functions.clock import epoch_seconds, utc_date
from tickloom.schemas import LONG, build_schema
from tickloom.sources.logs import BATCHES_PER_PERIOD, AppendLog

# A date's segments are compacted into one when their count would exceed this limit.
_MAX_PIECES_PER_DATE = 16


class PartialLog:
    """A log of per-batch partial results that are merged on read with ``combine``.

    Each batch writes only its own rows. Recent batches are periodically compacted into one segment per date, and
    much less often a date's segments are merged into one, which keeps the number of files to read small.

    Args:
        time: Timestamp column whose date is used to partition the rows.
        combine: Merges partial rows. Must be safe to apply repeatedly and to any subset of the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        # Parquet row group skipping works on numeric columns but not on TIMESTAMP_NTZ, so store the epoch hour too.
        self._log = AppendLog(spark, path, build_schema(schema, hour=LONG))
        self._names = schema.names
        self._time = time
        self._combine = combine

    def has_batches(self) -> bool:
        """Return whether any batch has been committed."""
        return self._log.has_batches()

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been committed."""
        self._compact_before(batch_id)
        self._log.append(self._with_hour(df), batch_id)

    def add_or_divert(
        self, df: DataFrame, condition: Column, other_log: "PartialLog", batch_id: int
    ) -> None:
        """Append rows matching ``condition`` to this log and the rest to ``other_log``, in a single pass."""
        for table in (self, other_log):
            table._compact_before(batch_id)
        self._log.append_or_divert(
            self._with_hour(df), condition, other_log._log, batch_id
        )

    def read(self) -> DataFrame:
        """Read and merge all partial rows."""
        return self._combine(self._log.read().select(*self._names))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the partial rows of the batch currently being written."""
        return self._log.read(batch_id).select(*self._names)

    def read_around(self, timestamps_df: DataFrame) -> DataFrame:
        """Read the partial rows for every hour that appears in the single-column ``timestamps_df``."""
        date_hours = (
            timestamps_df.toDF("time")
            .select(utc_date("time").cast("string"), _epoch_hour("time"))
            .distinct()
            .collect()
        )
        df = self._log.read_pieces(
            self._log.pieces({day for day, _ in date_hours}) if date_hours else []
        )
        return df.filter(col("hour").isin([hour for _, hour in date_hours])).select(
            *self._names
        )

    def _with_hour(self, df: DataFrame) -> DataFrame:
        return df.withColumn("hour", _epoch_hour(self._time))

    def _compact_before(self, batch_id: int) -> None:
        """Compact earlier batches once the oldest is a full period behind. The next compaction deletes their files."""
        if batch_id - min(
            self._log.batch_ids(), default=batch_id
        ) < BATCHES_PER_PERIOD or self._log.has(batch_id):
            return
        self._log.remove_own_superseded()
        segments = self._log.pieces(labels=())
        date_col = utc_date(self._time)
        for (label,) in (
            self._log.read_pieces(segments)
            .select(date_col.cast("string"))
            .distinct()
            .collect()
        ):
            if (
                len(
                    compacted_segments := set(self._log.pieces([label])) - set(segments)
                )
                >= _MAX_PIECES_PER_DATE
            ):
                segments += compacted_segments
        merged_df = self._combine(self._log.read_pieces(segments).select(*self._names))
        compacted_df = self._with_hour(merged_df).withColumns(
            {"created_at": lit(None), "batch_id": lit(batch_id - 1)}
        )
        self._log.rewrite(segments, compacted_df.hint("rebalance", "hour"), date_col)


def _epoch_hour(time: str) -> Column:
    return (epoch_seconds(time) / 3600).cast(LONG)
