"""Sorted hash arrays: read-only lookup tables that tasks write per shard and workers memory-map.

Each shard is one uncompressed Arrow file. The high bits of a hash select the shard and a small bucket within it, so
only the low bits are stored. Value rows are highly repetitive, so they are dictionary-encoded. Memory-mapped pages
are shared by all workers on a machine, and the operating system evicts them as needed.
"""

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tickloom.llm.arrays import (
    Groups,
    lengths_to_offsets,
    run_start_mask,
    stable_argsort,
)
from tickloom.llm.exchange import assign_shards

_BUCKET_ENTRIES = 8
# Well below the default Linux limit of 65,530 memory mappings per process.
_MAX_MAPPED_SHARDS = 30_000


@dataclass(frozen=True)
class HashArray:
    """A lookup table mapping 64-bit hashes to rows of ``width`` non-negative integers.

    Attributes:
        folder: URI or mounted path of a folder accessible to every executor.
        key_type: The dtype of the stored keys. With ``uint32``, the false positive rate is two in a billion.
    """

    folder: str
    name: str
    shards: int
    width: int
    key_type: str = "uint32"

    def write_shard(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write one shard's distinct hashes and their values. The write is idempotent, so task retries are safe."""
        bucket_count = len(hashes) // _BUCKET_ENTRIES + 1
        buckets = self._buckets(hashes, bucket_count)
        keys = hashes.astype(self.key_type)
        order = stable_argsort(buckets, keys.astype(np.uint64))
        value_groups = Groups(*columns)
        first_rows = value_groups.first_rows()
        arrays = {
            "directory": _downcast(
                lengths_to_offsets(np.bincount(buckets, minlength=bucket_count))
            ),
            "keys": keys[order],
            "codes": _downcast(value_groups.labels())[order],
            **{
                f"values_{i}": _downcast(column[first_rows])
                for i, column in enumerate(columns)
            },
        }
        table = pa.table(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )

        local_path = _mounted_path(self.folder)
        filesystem, folder = (
            (fs.LocalFileSystem(), local_path)
            if local_path
            else fs.FileSystem.from_uri(self.folder)
        )
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        filesystem.move(temp_path, f"{folder}/{self._file_name(shard)}")

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values as an array of shape ``(width, len(hashes))``, with zeros for missing hashes."""
        # Sort by the high bits so duplicates are looked up once and each file is read sequentially.
        order = stable_argsort(hashes >> 24)
        sorted_hashes = hashes[order]
        is_run_start = run_start_mask(sorted_hashes)
        distinct_hashes = sorted_hashes[np.flatnonzero(is_run_start)]
        shard_sizes = np.bincount(assign_shards(distinct_hashes, self.shards))
        shard_offsets = lengths_to_offsets(shard_sizes)
        values = np.zeros((self.width, len(distinct_hashes)), np.int64)
        for shard in np.flatnonzero(shard_sizes).tolist():
            rows = slice(shard_offsets[shard], shard_offsets[shard + 1])
            directory, keys, codes, *columns = self._mapped(shard)
            matches, entries = self._search(directory, keys, distinct_hashes[rows])
            entries = codes[entries].astype(np.int64)
            for target, column in zip(values[:, rows], columns):
                target[matches] = column[entries].astype(np.int64)
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = np.cumsum(is_run_start) - 1
        return values.take(inverse_indices, axis=1)

    def first_column(self, shard: int) -> np.ndarray:
        """Return the first value of every entry in a shard."""
        _, _, codes, values, *_ = self._mapped(shard)
        return values[codes].astype(np.int64)

    def _search(
        self, directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket and return the indices of the matches in ``hashes`` and in ``keys``."""
        buckets = self._buckets(hashes, len(directory) - 1)
        query_keys = hashes.astype(self.key_type)
        starts = directory[buckets].astype(np.int64)
        high = directory[buckets + 1].astype(np.int64) - 1
        rows = np.flatnonzero(starts <= high)
        low = starts[rows]
        high = high[rows]
        query_keys = query_keys[rows]
        for level in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.minimum(low + (1 << level), high)
            low += (probe - low) * (keys[probe] <= query_keys)
        matches = np.flatnonzero(keys[low] == query_keys)
        return rows[matches], low[matches]

    def _buckets(self, hashes: np.ndarray, bucket_count: int) -> np.ndarray:
        within_shard = (hashes >> 32) * self.shards & 0xFFFFFFFF
        return (within_shard * bucket_count >> 32).view(np.int64)

    def _mapped(self, shard: int) -> list[np.ndarray]:
        folder = _mounted_path(self.folder) or SparkFiles.get(
            posixpath.basename(self.folder)
        )
        return _memory_map_file(f"{folder}/{self._file_name(shard)}")

    def _file_name(self, shard: int) -> str:
        return f"{self.name}-{shard:05d}.arrow"


def distribute_folder(spark: SparkSession, folder: str) -> None:
    """Distribute a fully written folder to every executor, unless its files can be memory-mapped in place."""
    if not _mounted_path(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def _mounted_path(folder: str) -> str | None:
    parts = urlsplit(folder)
    return parts.path if parts.scheme in ("", "file") else None


@lru_cache(_MAX_MAPPED_SHARDS)
def _memory_map_file(path: str) -> list[np.ndarray]:
    with pa.memory_map(path) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
