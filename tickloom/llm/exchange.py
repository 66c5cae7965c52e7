"""Shuffle billions of small integer records by batching them into packets.

With one Spark row per n-gram or suffix, row overhead dominates both size and run time. Instead, each task serialises
all its records for one shard into a single row, or packet. Large packets are compressed column by column. Small
packets are sent uncompressed and processed in bulk, so a record never costs much more than a plain row would.
"""

import math
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from tickloom.llm.memory import released_when_idle
from tickloom.plans.scratch import ScratchFolder
from tickloom.session import configured, get_shuffle_partitions

PACKET_SCHEMA = "shard long, size long, payload binary"
# Without this setting, shuffle files remain on disk until the JVM garbage-collects their plan.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MIN_COMPRESSED_RECORDS = 256
# Length, first value, minimum value, bytes per value, and delta-encoding flag.
_COLUMN_HEADER = "<qqqB?"
# Rows are megabytes in size and already compressed; small row groups let a task read a few at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 64-bit integer arrays as planes of their varying bytes, delta-encoding non-decreasing arrays first."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = []
    for column in columns:
        for part in _encode_byte_planes(column.view(np.int64)):
            blocks += [
                compressor.compress(part),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*blocks, compressor.flush()])


def _encode_byte_planes(values: np.ndarray) -> Iterator[bytes | memoryview]:
    if not len(values):
        yield struct.pack(_COLUMN_HEADER, 0, 0, 0, 0, False)
        return
    first_value = values[0]
    is_sorted = bool((values[1:] >= values[:-1]).all())
    if is_sorted:
        values = values - np.concatenate([values[:1], values[:-1]])
    min_value = values.min()
    offsets = (values - min_value).view("<u8")
    byte_width = (int(offsets.max()).bit_length() + 7) // 8
    yield struct.pack(
        _COLUMN_HEADER, len(values), first_value, min_value, byte_width, is_sorted
    )
    for plane in range(byte_width):
        yield offsets.view(np.uint8)[plane::8].copy().data


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a :func:`pack` payload into signed 64-bit integer arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    columns, offset = [], 0
    while offset < len(data):
        length, first_value, min_value, byte_width, is_delta_encoded = (
            struct.unpack_from(_COLUMN_HEADER, data, offset)
        )
        offset += struct.calcsize(_COLUMN_HEADER)
        values = np.zeros(length, "<i8")
        for plane in range(byte_width):
            values.view(np.uint8)[plane::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        values += min_value
        columns.append(np.cumsum(values) + first_value if is_delta_encoded else values)
    return columns


def encode_packets(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Encode records as one :data:`PACKET_SCHEMA` row per target shard, preserving record order within each shard."""
    if (shard_ids[1:] < shard_ids[:-1]).any():
        order = stable_argsort(shard_ids)
        shard_ids, columns = shard_ids[order], [column[order] for column in columns]
    starts = np.flatnonzero(run_start_mask(shard_ids))
    sizes = np.diff(starts, append=len(shard_ids))
    small = np.flatnonzero(sizes < _MIN_COMPRESSED_RECORDS)
    large = np.flatnonzero(sizes >= _MIN_COMPRESSED_RECORDS)

    row_idx = concat_ranges(starts[small], sizes[small])
    matrix = np.stack([column[row_idx].view(np.int64) for column in columns], axis=1)
    offsets = lengths_to_offsets(sizes[small] * 8 * len(columns)).astype(np.int32)
    raw = pa.Array.from_buffers(
        pa.binary(),
        len(small),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )
    compressed = [
        pack([column[i : i + size] for column in columns])
        for i, size in zip(starts[large], sizes[large])
    ]

    packet_order = np.concatenate([small, large])
    payloads = pa.concat_arrays([raw, pa.array(compressed, pa.binary())])
    return pa.table(
        {
            "shard": shard_ids[starts[packet_order]],
            "size": sizes[packet_order],
            "payload": payloads,
        }
    )


def decode_packets(packets: pa.Table, num_columns: int) -> list[np.ndarray]:
    """Decode all records in ``packets`` into ``num_columns`` integer arrays."""
    sizes = packets["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    columns = [np.empty(offsets[-1], np.int64) for _ in range(num_columns)]
    is_small = sizes < _MIN_COMPRESSED_RECORDS

    raw = packets["payload"].filter(pa.array(is_small)).combine_chunks()
    raw_bytes = pc.binary_join(
        pa.ListArray.from_arrays([0, len(raw)], raw), pa.scalar(b"", raw.type)
    )[0].as_py()
    row_idx = concat_ranges(offsets[:-1][is_small], sizes[is_small])
    for column, values in zip(
        columns, np.frombuffer(raw_bytes, np.int64).reshape(-1, num_columns).T
    ):
        column[row_idx] = values
    for packet_idx in np.flatnonzero(~is_small):
        for column, values in zip(
            columns, unpack(packets["payload"][packet_idx].as_py()), strict=True
        ):
            column[offsets[packet_idx] : offsets[packet_idx + 1]] = values
    return columns


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return a shard count that respects ``shard_size`` and uses all shuffle partitions unless the input is small."""
    return max(
        1,
        math.ceil(total_size / shard_size),
        min(get_shuffle_partitions(spark), math.ceil(16 * total_size / shard_size)),
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shard ids, so that sorted hashes are also sorted by shard."""
    return ((hashes.view(np.uint64) >> 32) * num_shards >> 32).view(np.int64)


def map_shards(
    packets_df: DataFrame,
    num_shards: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(shard_id, packets)`` to every shard, including empty ones, with one task per shard."""

    def process_shard(key: tuple[pa.Scalar], packets: pa.Table) -> pa.Table:
        with released_when_idle():
            return func(key[0].as_py(), packets)

    empty_packets = packets_df.sparkSession.range(0, num_shards, 1, 1).select(
        "id", lit(0), lit(b"")
    )
    sharded_df = (
        packets_df.union(empty_packets)
        .withColumn("shard", col("shard").cast("int"))
        .repartitionById(num_shards, "shard")
    )
    return sharded_df.groupBy("shard").applyInArrow(process_shard, schema)


def cogroup_with_blocks(
    packets_df: DataFrame,
    blocks: DataFrame,
    func: Callable[[int, bytes, pa.Table], pa.Table],
    schema,
) -> DataFrame:
    """Cogroup ``(shard, payload)`` blocks with packets by shard and apply ``func(shard_id, payload, packets)``."""

    def process_block(
        key: tuple[pa.Scalar], block: pa.Table, packets: pa.Table
    ) -> pa.Table:
        with released_when_idle():
            return func(key[0].as_py(), block["payload"][0].as_py(), packets)

    return (
        blocks.select("shard", "payload")
        .groupBy("shard")
        .cogroup(packets_df.groupBy("shard"))
        .applyInArrow(process_block, schema)
    )


class StagedTable:
    """Blocks or packets written to a new folder under ``spark.checkpoint.dir``, where they outlive any executor.

    The shuffle files behind them are freed as soon as they are written.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = ScratchFolder(spark, "blocks")
        with configured(spark, SHUFFLE_CLEANUP_CONF):
            rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(self._folder.path)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete this table's staging directory. Call only after all downstream results have been written."""
        self._folder.discard()
