"""Versioned Parquet tables with atomic overwrite and merge, so readers never see a partial write."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from tickloom.functions.clock import utc_date
from tickloom.plans.scratch import cached
from tickloom.schemas import (
    WINDOW_TOTALS_SCHEMA,
    conform_to_schema,
    empty_dataframe,
    build_schema,
)
from tickloom.sources.folders import Folder

# Each task writes one file per table partition it holds. Above this many partitions, shuffling by
# partition costs less than the resulting small files would.
SMALL_PARTITION_COUNT = 16

_MANIFEST_FILE = "_manifest.json"


class LoadId(NamedTuple):
    """Idempotency key for a write. A stream uses its name and its increasing batch ids."""

    name: str
    sequence: int = 0


@dataclass
class _Manifest:
    version: int = -1
    partitions: dict[str, int] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    def has(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.name, -1) >= load_id.sequence
        )


class VersionedTable:
    """A single-writer, copy-on-write table.

    Each commit writes the affected partitions to a new ``version=N`` directory, along with a manifest
    recording the current version of each partition and the applied loads. A single rename publishes
    both, so a job that fails midway leaves the table unchanged and is safe to retry.

    Args:
        partition: A date or numeric expression derived from the row key. If omitted, a merge rewrites all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column | None = None,
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self._is_partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._is_partitioned else lit("all")
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later commits."""
        manifest = self._manifest()
        return self._read(manifest, manifest.partitions)

    def last_applied(self, name: str) -> int:
        """Return the sequence number of the last applied load with this name, or -1 if there is none."""
        return self._manifest().loads.get(name, -1)

    def loads(self) -> list[LoadId]:
        """Return the last applied load for each name."""
        return [LoadId(*entry) for entry in self._manifest().loads.items()]

    def has_batches(self) -> bool:
        """Return whether any named load has been applied."""
        return bool(self._manifest().loads)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset its load history."""
        self._commit(
            _Manifest(self._manifest().version), df, gather=self._is_partitioned
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        If none of those partitions exist yet, ``changes`` is written as is.
        """
        manifest = self._manifest()
        if manifest.has(load_id):
            return
        with cached(changes) as changes:
            affected_partitions = {
                value
                for (value,) in changes.select(self._partition).distinct().collect()
            }
            if not affected_partitions:
                return
            if load_id is not None:
                manifest.loads[load_id.name] = load_id.sequence
            all_partitions_new = affected_partitions.isdisjoint(manifest.partitions)
            merged = (
                changes
                if all_partitions_new
                else merge_fn(self._read(manifest, affected_partitions), changes)
            )
            self._commit(
                manifest,
                merged,
                gather=len(affected_partitions) > SMALL_PARTITION_COUNT,
            )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], load_id: LoadId | None = None
    ) -> None:
        """Insert or replace rows by ``keys``. ``changes`` must contain one row per key."""

        def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, list(keys), "left_anti").unionByName(
                conform_to_schema(updates, self.schema)
            )

        self.merge(changes, upsert_rows, load_id)

    def superseded_paths(self) -> list[str]:
        """List unreferenced version directories. A retention job may delete them once readers have finished."""
        manifest = self._manifest()
        active_versions = {manifest.version, *manifest.partitions.values()}
        return [
            self._version_path(version)
            for version in self._versions()
            if version not in active_versions
        ]

    def _versions(self) -> list[int]:
        return sorted(map(int, self.folder.labels("version")))

    def _version_path(self, version: int) -> str:
        return f"{self.folder.path}/version={version}"

    def _manifest(self) -> _Manifest:
        versions = self._versions()
        if not versions:
            return _Manifest()
        return _Manifest(
            **json.loads(
                (self.folder / f"version={versions[-1]}").read_note(_MANIFEST_FILE)
            )
        )

    def _read(self, manifest: _Manifest, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self._version_path(version)}/part={partition_value}"
            for partition_value, version in manifest.partitions.items()
            if partition_value in partitions
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )

    def _commit(self, manifest: _Manifest, df: DataFrame, gather: bool) -> None:
        output_df = conform_to_schema(df, self.schema).withColumn(
            "part", self._partition
        )
        if gather:
            output_df = output_df.hint("rebalance", "part")
        manifest.version += 1
        with self.folder.draft() as staging_dir:
            output_df.write.partitionBy("part").parquet(staging_dir.path)
            manifest.partitions.update(
                dict.fromkeys(staging_dir.labels("part"), manifest.version)
            )
            staging_dir.write_note(_MANIFEST_FILE, json.dumps(asdict(manifest)))
            staging_dir.publish_as(self.folder / f"version={manifest.version}")


def totals_table(spark: SparkSession, path: str, **extra: DataType) -> VersionedTable:
    """Return a date-partitioned table of window totals with any ``extra`` columns."""
    return VersionedTable(
        spark,
        path,
        build_schema(WINDOW_TOTALS_SCHEMA, **extra),
        utc_date("window_start"),
    )
