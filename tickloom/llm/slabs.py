"""Split a corpus into slabs (numbered batches of whole documents) and find candidate duplicate regions.

This is the first stage of both substring deduplicators. Each text window is assigned an *anchor*: the minimum hash
of the shorter seeds it contains (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Identical windows have the
same anchor, so a window can be pruned if its anchor occurs in no other document. Adjacent windows usually share an
anchor, which makes counting anchors an order of magnitude cheaper than counting windows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import (
    Groups,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from tickloom.llm.batches import Fields, to_arrow_arrays, iter_chunks
from tickloom.llm.exchange import (
    PACKET_SCHEMA,
    StagedTable,
    cogroup_with_blocks,
    encode_packets,
    map_shards,
    decode_packets,
    shard_count,
    assign_shards,
)
from tickloom.llm.hashing import mix64
from tickloom.plans.workers import ship_library

SLAB_BYTES = 4 * 2**20

_SHARD_ANCHORS = 1_500_000
_NO_WINDOW = -1
# Number of windows per chunk when computing anchors, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15


class Slab(NamedTuple):
    """A batch of a few megabytes of documents. Those with a null id have ``has_id`` false and are never matched."""

    number: int
    doc_ids: np.ndarray
    has_id: np.ndarray
    texts: list[bytes]


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor within one document, in text order."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def split(self, max_windows: np.ndarray | int) -> tuple["Runs", np.ndarray]:
        """Split runs into chunks of at most ``max_windows`` windows; return the chunks and their parent run indices."""
        chunk_counts = (self.windows + max_windows - 1) // max_windows
        run_indices = lengths_to_segment_ids(chunk_counts)
        max_windows = np.broadcast_to(max_windows, len(chunk_counts))[run_indices]
        offsets = max_windows * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        window_counts = np.minimum(self.windows[run_indices] - offsets, max_windows)
        return (
            Runs(
                self.owners[run_indices],
                self.starts[run_indices] + offsets,
                window_counts,
                self.anchors[run_indices],
            ),
            run_indices,
        )


def find_runs(
    get_seed_hashes: Callable[[int, int], np.ndarray],
    seeds_per_window: int,
    offsets: np.ndarray,
    window_counts: np.ndarray,
) -> Runs:
    """Find the anchor runs in a sequence of concatenated texts.

    Args:
        get_seed_hashes: Returns the hashes of the seeds that start in a given range of positions.
        offsets: Start offset of each text, followed by the end offset of the last text.
        window_counts: Number of windows in each text, which is less than its number of positions.
    """
    is_gap = np.zeros(offsets[-1], bool)
    is_gap[
        concat_ranges(offsets[:-1] + window_counts, np.diff(offsets) - window_counts)
    ] = True
    end = (offsets[:-1] + window_counts)[window_counts > 0].max(initial=0)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    previous_anchor = _NO_WINDOW
    for chunk_start in range(0, end, _CHUNK_SIZE):
        chunk_end = min(chunk_start + _CHUNK_SIZE, end)
        min_hashes = (
            get_seed_hashes(chunk_start, chunk_end + seeds_per_window - 1) >> 1
        ).view(np.int64)
        covered = 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        min_hashes[is_gap[chunk_start:chunk_end]] = _NO_WINDOW
        boundaries = np.flatnonzero(run_start_mask(min_hashes))[
            int(min_hashes[0] == previous_anchor) :
        ]
        run_starts.append(chunk_start + boundaries)
        anchors.append(min_hashes[boundaries])
        previous_anchor = min_hashes[-1]

    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    lengths = np.diff(run_starts, append=end)
    is_valid = anchors != _NO_WINDOW
    run_starts = run_starts[is_valid]
    return Runs(
        lengths_to_segment_ids(np.diff(np.searchsorted(run_starts, offsets))),
        run_starts,
        lengths[is_valid],
        mix64(anchors[is_valid]),
    )


def make_block_id(index: int) -> int:
    """Return an id for the current task's ``index``-th block, unique within the Spark stage."""
    return TaskContext.get().partitionId() << 24 | index


class SlabbedCorpus:
    """A ``(doc_id, text, ...)`` DataFrame staged as compressed slabs.

    A slab id and offset identify a corpus position independently of document ids, so results map back to their rows
    without joining on text or id.
    """

    def __init__(self, docs: DataFrame, slab_bytes: int = SLAB_BYTES):
        self.spark = docs.sparkSession
        ship_library(self.spark)
        self._names = docs.columns
        df = docs.withColumn("text", col("text").cast("string")).select(
            "*", col("doc_id").cast("long")
        )
        df = df.toDF(*(f"column_{i}" for i in range(len(self._names))), "id")
        self._columns = df.drop("id").schema
        self._text = text_col = (
            f"column_{[name.lower() for name in self._names].index('text')}"
        )

        def to_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index, chunk in enumerate(iter_chunks(batches, text_col, slab_bytes)):
                size = chunk[text_col].nbytes
                yield pa.record_batch(
                    {
                        "shard": [make_block_id(index)],
                        "size": [size],
                        "payload": [_serialise_rows(chunk)],
                    }
                )

        self._slabs = StagedTable(df.mapInArrow(to_slabs, PACKET_SCHEMA)).rows
        self.text_bytes = self._slabs.agg(F.sum("size")).first()[0] or 0

    def repeated_runs(
        self,
        get_runs: Callable[[Slab], Runs],
        bytes_per_run: float,
        process_runs: Callable[[Slab, Runs, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_runs`` to each slab's runs whose anchor also occurs in another document.

        Anchors are pre-aggregated, so each slab shuffles one record per distinct anchor.

        Args:
            bytes_per_run: Approximate bytes of text per run, used only to size the shards.
            process_runs: Called with the slab, its repeated runs, and the approximate count of each run's anchor.
        """
        text_col = self._text
        num_shards = shard_count(
            self.spark, self.text_bytes / bytes_per_run, _SHARD_ANCHORS
        )

        def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slab_id, payload in zip(
                    batch["shard"].to_pylist(), batch["payload"]
                ):
                    runs = get_runs(
                        _build_slab(slab_id, _rows(payload.as_py()), text_col)
                    )
                    yield from _build_anchor_packets(
                        slab_id, runs, num_shards
                    ).to_batches()

        def process_slab(
            slab_id: int, payload: bytes, count_packets: pa.Table
        ) -> pa.Table:
            slab = _build_slab(slab_id, _rows(payload), text_col)
            runs = get_runs(slab)
            groups = Groups(runs.anchors)
            group_indices, counts = decode_packets(count_packets, 2)
            totals = np.ones(len(groups), np.int64)
            totals[group_indices] = counts
            totals = totals[groups.labels()]
            return process_runs(
                slab, Runs(*(column[totals > 1] for column in runs)), totals[totals > 1]
            )

        anchor_counts_df = map_shards(
            self._slabs.mapInArrow(emit_anchors, PACKET_SCHEMA),
            num_shards,
            _count_anchors,
            PACKET_SCHEMA,
        )
        return cogroup_with_blocks(anchor_counts_df, self._slabs, process_slab, schema)

    def annotate(
        self,
        spans_df: DataFrame,
        kernel: Callable[[Slab, np.ndarray, np.ndarray], Fields],
        fields_ddl: str,
    ) -> DataFrame:
        """Return the original rows plus the columns that ``kernel`` computes from each slab and its spans.

        Existing columns with the same names are replaced.

        Args:
            spans_df: Packets of ``(start, end)`` records, keyed by slab.
        """
        added_fields = StructType.fromDDL(fields_ddl)
        passthrough_indices = [
            i
            for i, name in enumerate(self._names)
            if name.lower() not in added_fields.names
        ]
        output_schema = StructType(
            [*(self._columns[i] for i in passthrough_indices), *added_fields]
        )
        text_col = self._text
        added_arrow_schema = to_arrow_schema(added_fields)
        output_arrow_schema = to_arrow_schema(output_schema)

        def annotate_slab(slab_id: int, payload: bytes, received: pa.Table) -> pa.Table:
            rows = _rows(payload)
            added_columns = to_arrow_arrays(
                kernel(
                    _build_slab(slab_id, rows, text_col), *decode_packets(received, 2)
                ),
                added_arrow_schema,
            )
            return pa.Table.from_arrays(
                [*rows.select(passthrough_indices).columns, *added_columns],
                schema=output_arrow_schema,
            )

        return cogroup_with_blocks(
            spans_df, self._slabs, annotate_slab, output_schema
        ).toDF(*(self._names[i] for i in passthrough_indices), *added_fields.names)


def _build_anchor_packets(slab_id: int, runs: Runs, num_shards: int) -> pa.Table:
    """Encode each distinct anchor in a slab with its run count, or with 1 if all its runs are in one document."""
    groups = Groups(runs.anchors)
    doc_indices = runs.owners.take(groups.order)
    sizes = groups.sizes()
    counts = np.where(
        doc_indices.take(groups.starts) == doc_indices.take(groups.starts + sizes - 1),
        1,
        sizes,
    )
    (anchors,), source_keys = groups.keys, (
        np.full(len(groups), slab_id),
        np.arange(len(groups)),
    )
    # Anchors are truncated to 48 bits. Collisions only add candidates, which are compared in full later.
    return encode_packets(
        assign_shards(anchors, num_shards), anchors >> 16, counts, *source_keys
    )


def _count_anchors(_: int, received: pa.Table) -> pa.Table:
    anchors, counts, slab_ids, group_indices = decode_packets(received, 4)
    groups = Groups(anchors)
    totals = groups.reduce(np.add, counts)[groups.labels()]
    is_repeated = totals > 1
    return encode_packets(
        slab_ids[is_repeated], group_indices[is_repeated], totals[is_repeated]
    )


def _serialise_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _rows(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _build_slab(slab_id: int, rows: pa.Table, text_col: str) -> Slab:
    texts = rows[text_col].cast(pa.large_binary()).fill_null(b"").to_pylist()
    return Slab(
        slab_id,
        rows["id"].fill_null(0).to_numpy(),
        rows["id"].is_valid().to_numpy(),
        texts,
    )
