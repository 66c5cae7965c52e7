"""Append-only Parquet tables with exactly-once batch writes."""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, substring_index, when
from pyspark.sql.types import StructType

from tickloom.functions.clock import utc_now
from tickloom.plans.scratch import SPLITTABLE_PARQUET_OPTIONS
from tickloom.schemas import (
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    conform_to_schema,
    empty_dataframe,
    build_schema,
)
from tickloom.sources.folders import Folder, OwnedDirectories, escape_glob

# Spark launches a parallel listing job for a directory with more subdirectories than this.
BATCHES_PER_PERIOD = 32

_PERIOD_DIGITS = 10
_COMPACTION_DIR = "_rewrites"
_MANIFEST_FILE = "_manifest.json"


@dataclass
class _CompactionManifest:
    """The inclusive ranges of compacted batch ids, and the segments that now hold their rows."""

    version: int = -1
    replaced: list[list[int]] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)

    def has(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self.replaced)

    def add(self, batch_ids: Iterable[int]) -> None:
        ranges, self.replaced = (
            sorted([*self.replaced, *([batch_id, batch_id] for batch_id in batch_ids)]),
            [],
        )
        for first, last in ranges:
            if self.replaced and self.replaced[-1][1] + 1 == first:
                self.replaced[-1][1] = last
            else:
                self.replaced.append([first, last])


class AppendLog:
    """A table with one ``period=P/batch_id=N`` partition per batch. Batch ids increase, with 32 per period.

    Each batch is staged and then committed with an atomic rename. Appends are idempotent per batch id,
    which turns the at-least-once calls of ``foreachBatch`` into exactly-once writes. Rows get a
    ``batch_id`` that records write order, and a ``created_at`` column unless they already have one.

    Maintenance jobs :meth:`rewrite` log segments (``pieces``): appended batches or earlier compaction output.

    Args:
        forward: Callback invoked with each new batch just before commit, and again if a failed commit is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        forward: Callable[[DataFrame], None] | None = None,
    ):
        self.folder = Folder(spark, path)
        self._spark = spark
        self._schema = build_schema(schema, created_at=TIMESTAMP_NTZ)
        self._forward = forward
        self._own = OwnedDirectories()

    def batch_ids(self) -> list[int]:
        """Return the ids of the uncompacted batches, oldest first."""
        return self._batch_ids(self._rewrites())

    def newest_batch_id(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        ids_by_period = (
            self._batches_in(period)
            for period in reversed(self.folder.labels("period"))
        )
        return max(
            [
                *next(filter(None, ids_by_period), [-1]),
                *(last for _, last in self._rewrites().replaced),
            ]
        )

    def has_batches(self) -> bool:
        """Return whether any batch has been committed."""
        return self.newest_batch_id() >= 0

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has been committed. Empty batches are never committed."""
        return (
            self.folder / _batch_partition_path(batch_id)
        ).exists() or self._rewrites().has(batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` as a batch, using the next id by default. Empty or already committed batches are skipped."""
        self._write(
            df,
            lit(0),
            [self],
            self.newest_batch_id() + 1 if batch_id is None else batch_id,
        )

    def append_or_divert(
        self, df: DataFrame, condition: Column, other_log: "AppendLog", batch_id: int
    ) -> None:
        """Append rows matching ``condition`` to this log and the rest to ``other_log``, in a single pass."""
        self._write(df, when(condition, 0).otherwise(1), [self, other_log], batch_id)

    def adopt(self, staged_dir: Folder, batch_id: int) -> None:
        """Commit a directory of fully written Parquet files by moving it into the log as a batch."""
        if self._forward is not None:
            self._forward(
                self._spark.read.schema(self._schema).parquet(staged_dir.path)
            )
        self._own.publish(staged_dir, self.folder / _batch_partition_path(batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read a snapshot of the log, or of one batch (empty once compacted). Later batches are not visible."""
        if batch_id is not None:
            segment = _batch_partition_path(batch_id)
            return self.read_pieces(
                [segment] if (self.folder / segment).exists() else []
            )
        manifest = self._rewrites()
        periods = self.folder.labels("period")
        segments = []
        for period in periods:
            first_id = int(period) * BATCHES_PER_PERIOD
            compacted_flags = [
                manifest.has(batch)
                for batch in range(first_id, first_id + BATCHES_PER_PERIOD)
            ]
            # Spark treats scans of the same path as identical, so a period that may still grow is read by batch path.
            if period != periods[-1] and not any(compacted_flags):
                segments.append(f"period={period}")
            elif not all(compacted_flags):
                segments += [
                    _batch_partition_path(batch)
                    for batch in self._batches_in(period)
                    if not manifest.has(batch)
                ]
        df = self.read_pieces([*manifest.pieces, *segments])
        # Retry after a concurrent compaction, which may have deleted batches before they were listed.
        return df if self._rewrites().version == manifest.version else self.read()

    def read_pieces(self, segments: Collection[str], *extra_cols: Column) -> DataFrame:
        """Read the given segments and add any ``extra_cols``, which may reference the file ``_metadata`` column."""
        schema = build_schema(self._schema, batch_id=LONG)
        if segments:
            reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
            df = reader.parquet(
                *(f"{self.folder.path}/{segment}" for segment in segments)
            )
        else:
            df = empty_dataframe(
                self._spark,
                build_schema(schema, _metadata=build_schema(file_path=STRING)),
            )
        return df.select(
            *self._schema.names,
            coalesce("batch_id", _batch_id_from_file_path()).alias("batch_id"),
            *extra_cols,
        )

    def stream(self, after: int = -1) -> DataFrame:
        """Stream all existing and future rows. A committed batch is never split across triggers.

        Args:
            after: Batch id up to which the stream's checkpoint is complete. Earlier periods are not listed.

        Raises:
            ValueError: If a later batch has been compacted and its files deleted.
        """
        for first, last in self._rewrites().replaced:
            if (
                last > after
                and not (
                    self.folder / _batch_partition_path(max(first, after + 1))
                ).exists()
            ):
                raise ValueError(
                    f"{self.folder.path} was compacted up to batch {last} before this stream had read it."
                )
        period = _period(after + 1)
        (self.folder / f"period={period}").create()
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(
            f"{escape_glob(self.folder.path)}/period={_glob_periods_from(period)}"
        )
        return df.withColumn("batch_id", _batch_id_from_file_path())

    def pieces(self, labels: Collection[str] | None = None) -> list[str]:
        """List the active segments. ``labels`` filters compacted segments; uncompacted batches are always included."""
        manifest = self._rewrites()
        compacted = [
            segment
            for segment in manifest.pieces
            if labels is None or segment.rpartition("=")[2] in labels
        ]
        return [*compacted, *map(_batch_partition_path, self._batch_ids(manifest))]

    def pieces_with(
        self, condition: Column, candidates: Collection[str] | None = None
    ) -> list[str]:
        """List the segments that contain at least one row matching ``condition``."""
        segment_col = regexp_extract(
            "_metadata.file_path", rf"/((?:{_COMPACTION_DIR}/)?[^/]+/[^/]+)/[^/]+$", 1
        ).alias("piece")
        matching_df = self.read_pieces(
            self.pieces() if candidates is None else candidates, segment_col
        ).filter(condition)
        return sorted(
            name for (name,) in matching_df.select("piece").distinct().collect()
        )

    def rewrite(self, segments: Collection[str], df: DataFrame, label: Column) -> None:
        """Atomically replace ``segments`` with ``df``, partitioned into one new segment per ``label`` value.

        Concurrent appends are safe, but only one rewrite may run at a time. Rows keep their ``batch_id``,
        retries of the replaced batches are still skipped, and streams do not read the new segments.
        """
        manifest = self._rewrites()
        manifest.version += 1
        manifest.add(
            int(segment.rpartition("=")[2])
            for segment in segments
            if not segment.startswith(_COMPACTION_DIR)
        )
        version_dir = f"{_COMPACTION_DIR}/version={manifest.version}"
        with self.folder.draft() as staging_dir:
            labelled_df = conform_to_schema(
                df,
                build_schema(self._schema, batch_id=LONG),
                label.cast("string").alias("label"),
            )
            labelled_df.write.options(**SPLITTABLE_PARQUET_OPTIONS).partitionBy(
                "label"
            ).parquet(staging_dir.path)
            partitions = [f"label={name}" for name in staging_dir.labels("label")]
            manifest.pieces = [
                *sorted(set(manifest.pieces) - set(segments)),
                *(f"{version_dir}/{name}" for name in partitions),
            ]
            staging_dir.write_note(_MANIFEST_FILE, json.dumps(asdict(manifest)))
            self._own.publish(staging_dir, self.folder / version_dir, partitions)

    def superseded_paths(self) -> list[str]:
        """List directories replaced by compaction. A retention job may delete them once readers and streams finish."""
        manifest = self._rewrites()
        stored_ids = (
            batch_id
            for period in self.folder.labels("period")
            for batch_id in self._batches_in(period)
        )
        superseded = [
            _batch_partition_path(batch_id)
            for batch_id in stored_ids
            if manifest.has(batch_id)
        ]
        for version_dir in (
            f"{_COMPACTION_DIR}/version={version}"
            for version in range(manifest.version)
        ):
            segments = (
                f"{version_dir}/label={name}"
                for name in (self.folder / version_dir).labels("label")
            )
            superseded += [
                segment for segment in segments if segment not in manifest.pieces
            ]
        return [f"{self.folder.path}/{segment}" for segment in superseded]

    def remove_own_superseded(self) -> None:
        """Delete the :meth:`superseded_paths` that were written by this instance."""
        owned_paths = self._own.paths()
        for path in owned_paths - {
            f"{self.folder.path}/{segment}" for segment in self.pieces()
        }:
            self._own.discard(path)

    def _batches_in(self, period: str) -> list[int]:
        return sorted(map(int, (self.folder / f"period={period}").labels("batch_id")))

    def _batch_ids(self, manifest: _CompactionManifest) -> list[int]:
        def has_uncompacted_ids(period: str) -> bool:
            first_id = int(period) * BATCHES_PER_PERIOD
            return not all(
                map(manifest.has, range(first_id, first_id + BATCHES_PER_PERIOD))
            )

        periods = filter(has_uncompacted_ids, self.folder.labels("period"))
        return [
            batch_id
            for period in periods
            for batch_id in self._batches_in(period)
            if not manifest.has(batch_id)
        ]

    def _rewrites(self) -> _CompactionManifest:
        compaction_dir = self.folder / _COMPACTION_DIR
        if not (versions := compaction_dir.labels("version")):
            return _CompactionManifest()
        return _CompactionManifest(
            **json.loads(
                (compaction_dir / f"version={max(map(int, versions))}").read_note(
                    _MANIFEST_FILE
                )
            )
        )

    def _write(
        self, df: DataFrame, route: Column, logs: Sequence["AppendLog"], batch_id: int
    ) -> None:
        """Write each row to the log at index ``route``. Logs that receive no rows get no batch directory."""
        pending_logs = {
            index: log for index, log in enumerate(logs) if not log.has(batch_id)
        }
        if not pending_logs:
            return
        timestamped_df = (
            df if "created_at" in df.columns else df.withColumn("created_at", utc_now())
        )
        routed_df = conform_to_schema(
            timestamped_df,
            build_schema(*(log._schema for log in logs)),
            route.alias("route"),
        )
        with self.folder.draft() as staging_dir:
            routed_df.write.options(**SPLITTABLE_PARQUET_OPTIONS).partitionBy(
                "route"
            ).parquet(staging_dir.path)
            for index, log in pending_logs.items():
                if (partition_dir := staging_dir / f"route={index}").exists():
                    log.adopt(partition_dir, batch_id)


Scan = Callable[[AppendLog], DataFrame]


def _period(batch_id: int) -> str:
    return f"{batch_id // BATCHES_PER_PERIOD:0{_PERIOD_DIGITS}d}"


def _batch_partition_path(batch_id: int) -> str:
    return f"period={_period(batch_id)}/batch_id={batch_id}"


def _batch_id_from_file_path() -> Column:
    return substring_index(
        substring_index("_metadata.file_path", "/batch_id=", -1), "/", 1
    ).try_cast(LONG)


def _glob_periods_from(period: str) -> str:
    """Build a glob matching ``period`` and all later periods (those whose first differing digit is higher)."""
    later_patterns = (
        f"{period[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(period)
        if digit != "9"
    )
    return f"{{{','.join([period, *later_patterns])}}}"
