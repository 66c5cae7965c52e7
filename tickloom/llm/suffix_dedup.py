"""Exact substring deduplication using a suffix array built by distributed prefix doubling.

1. Anchors (see :mod:`tickloom.llm.slabs`) filter out text that provably contains no duplicates. The remaining
   passages are packed into blocks, with similar passages co-located and identical passages stored once.
2. Each suffix is initially ranked by its first few bytes. Each pass pairs every rank with the rank at an increasing
   offset, range-partitions and sorts the pairs, and assigns new ranks (Manber and Myers, 1993). Suffixes that
   have become unique are discarded (Dementiev et al., 2008).
3. Iteration ends when no suffixes remain or the prefix length reaches the threshold. Adjacent suffix array
   entries with equal prefixes are then duplicates, and only those in the first document are kept.

Pairs are pre-aggregated before the shuffle, so a string with a billion copies costs only one record per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tickloom.llm.arrays import (
    Groups,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from tickloom.llm.batches import (
    SPANS_TYPE,
    Fields,
    split_around_spans,
    iter_chunks,
    to_span_array,
)
from tickloom.llm.exchange import (
    PACKET_SCHEMA,
    StagedTable,
    cogroup_with_blocks,
    pack,
    encode_packets,
    map_shards,
    decode_packets,
    shard_count,
    unpack,
)
from tickloom.llm.hashing import read_lanes, mix64, strided_hashes
from tickloom.llm.slabs import (
    SLAB_BYTES,
    Runs,
    Slab,
    SlabbedCorpus,
    make_block_id,
    find_runs,
)

_OUTPUT_SCHEMA = f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary, kept_text string"
_PASSAGE_SCHEMA = "label long, doc_id long, slab long, start long, text binary"
_BLOCK_SCHEMA = "shard long, payload binary, probes array<binary>"

# Maximum number of bytes that fit in a non-negative 64-bit rank.
_RANK_BYTES = 7
_DISCARDED = -1
_CORPUS_BYTES_PER_TASK = 64 * 2**20
_PASSAGES_PER_LABEL = 1000
_RANGE_SUFFIXES = 3_000_000
_SUFFIXES_PER_PROBE = 2048
_PROBES_PER_RANGE = 60
# Split passages at anchors divisible by this value, so near-duplicates get the same chunk boundaries.
_SPLIT_INTERVAL_RUNS = 48


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, slab_bytes: int = SLAB_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matches are computed on the original input and never cross document boundaries. The result is exact.

    Null text is treated as empty, and long text is never truncated. Each input row produces one output row. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.

    Args:
        docs: DataFrame with an integer ``doc_id`` column and a ``text`` column.
        slab_bytes: Bytes of text that a task holds in memory at a time.

    Returns:
        ``docs`` with these columns added or replaced: ``n_bytes``, ``n_removed``,
        ``removed_spans`` (maximal half-open byte ranges), ``kept_bytes``, and ``kept_text``, which is the kept
        bytes decoded as text, dropping any character split by a span boundary.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    depths = _depths(min_bytes)
    offsets = [next_depth - depth for depth, next_depth in pairwise(depths)]

    corpus = SlabbedCorpus(docs, slab_bytes)
    block_bytes = slab_bytes // 4
    find_runs_fn = partial(_find_byte_runs, window=min_bytes)
    split_fn = partial(_split_passages, window=min_bytes, limit=block_bytes)
    passages = corpus.repeated_runs(
        find_runs_fn, min_bytes / 5, split_fn, _PASSAGE_SCHEMA
    )
    num_partitions = shard_count(
        corpus.spark, corpus.text_bytes, _CORPUS_BYTES_PER_TASK
    )
    sorted_passages = passages.repartition(
        num_partitions, "label"
    ).sortWithinPartitions("label")
    build_blocks_fn = partial(
        _build_initial_blocks, depth=depths[0], offset=offsets[0], limit=block_bytes
    )
    blocks = StagedTable(sorted_passages.mapInArrow(build_blocks_fn, _BLOCK_SCHEMA))

    for offset, next_offset in pairwise(offsets):
        ranks = _sort_pairs(blocks.rows, offset, _count_occurrences, _rerank)
        advance_fn = partial(_advance_block, offset=offset, next_offset=next_offset)
        previous_blocks = blocks
        blocks = StagedTable(
            cogroup_with_blocks(ranks, blocks.rows, advance_fn, _BLOCK_SCHEMA)
        )
        previous_blocks.discard()

    first_doc_ids = _sort_pairs(
        blocks.rows, offsets[-1], _find_first_documents, _find_owners
    )
    spans = StagedTable(
        cogroup_with_blocks(
            first_doc_ids,
            blocks.rows,
            partial(_find_duplicate_spans, offset=offsets[-1], window=min_bytes),
            PACKET_SCHEMA,
        )
    )
    blocks.discard()
    return corpus.annotate(spans.rows, _remove_spans, _OUTPUT_SCHEMA)


def _depths(threshold: int) -> list[int]:
    """Return the prefix length for each pass, each at most twice the previous one, e.g. 7, 13, 25 and 50."""
    depths = [math.ceil(threshold / 2), threshold]
    while depths[0] > _RANK_BYTES:
        depths.insert(0, math.ceil(depths[0] / 2))
    return depths


def _text_starts(texts: list[bytes]) -> np.ndarray:
    """Return the offsets of the concatenated texts, allowing for one separator byte after each."""
    return lengths_to_offsets([len(text) + 1 for text in texts])


def _join_texts(texts: list[bytes]) -> bytes:
    return b"\0".join([*texts, b""])


def _find_byte_runs(slab: Slab, window: int) -> Runs:
    seed_bytes = 2 * window // 3
    lanes = read_lanes(_join_texts(slab.texts))
    starts = _text_starts(slab.texts)
    lane_bytes = min(seed_bytes, 8)
    last_lane_offset = seed_bytes - seed_bytes % lane_bytes - lane_bytes

    def hash_seeds(start: int, stop: int) -> np.ndarray:
        return strided_hashes(
            lanes[start : stop + last_lane_offset] << 8 * (8 - lane_bytes),
            lane_bytes,
            last_lane_offset,
        )

    window_counts = np.maximum(np.diff(starts) - window, 0) * slab.has_id
    return find_runs(
        hash_seeds, window - last_lane_offset - lane_bytes + 1, starts, window_counts
    )


def _split_passages(
    slab: Slab, runs: Runs, totals: np.ndarray, window: int, limit: int
) -> pa.Table:
    """Merge adjacent runs into passages of at most ``limit`` windows, each labelled with its minimum anchor.

    Labels of frequent anchors are salted to avoid partition skew.
    """
    is_passage_start = run_start_mask(
        runs.starts - lengths_to_offsets(runs.windows)[:-1]
    ) | (runs.anchors % _SPLIT_INTERVAL_RUNS == 0)
    first_runs = np.flatnonzero(is_passage_start)
    window_counts = np.add.reduceat(runs.windows, first_runs)
    anchors = np.minimum.reduceat(runs.anchors, first_runs)
    frequencies = np.maximum.reduceat(
        totals * (runs.anchors == anchors[np.cumsum(is_passage_start) - 1]), first_runs
    )
    salts = mix64(runs.starts[first_runs] + slab.number) % (
        frequencies // _PASSAGES_PER_LABEL + 1
    ).view(np.uint64)
    passages, _ = Runs(
        runs.owners[first_runs], runs.starts[first_runs], window_counts, anchors + salts
    ).split(limit)
    data = _join_texts(slab.texts)
    ends = passages.starts + passages.windows + window - 1
    return pa.table(
        {
            "label": passages.anchors.view(np.int64),
            "doc_id": slab.doc_ids[passages.owners],
            "slab": np.full(len(ends), slab.number),
            "start": passages.starts,
            "text": pa.array(
                [
                    data[start:end]
                    for start, end in zip(passages.starts.tolist(), ends.tolist())
                ],
                pa.binary(),
            ),
        }
    )


@dataclass(frozen=True)
class _Block:
    """Concatenated passages, with the current rank of the suffix at each position.

    Attributes:
        doc_ids, slabs, starts: Source document, slab and offset of each passage.
        texts: Index of each passage into the block's distinct texts; only distinct texts are stored.
        lengths: Length of each distinct text, including its separator byte.
        names: Index into ``ranks`` for each position, or ``_DISCARDED`` if its suffix is discarded or too short.
        ranks: Distinct ranks in this block, in ascending order.
    """

    doc_ids: np.ndarray
    slabs: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    lengths: np.ndarray
    names: np.ndarray
    ranks: np.ndarray

    def paired(self, offset: int) -> np.ndarray:
        """Return the positions ``i`` where both ``i`` and ``i + offset`` have a rank."""
        has_rank = self.names != _DISCARDED
        return np.flatnonzero(has_rank[:-offset] & has_rank[offset:])

    def pairs(self, offset: int) -> tuple[np.ndarray, Groups]:
        """Return the paired positions and their grouping by rank pair."""
        positions = self.paired(offset)
        pair_keys = self.names.take(positions)
        pair_keys <<= self._name_bits
        pair_keys |= self.names[offset:].take(positions)
        return positions, Groups(pair_keys)

    @property
    def _name_bits(self) -> int:
        return len(self.ranks).bit_length()

    def ranks_of(self, pairs: Groups) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right ranks of each distinct pair."""
        (pair_keys,) = pairs.keys
        return self.ranks.take(pair_keys >> self._name_bits), self.ranks.take(
            pair_keys & (1 << self._name_bits) - 1
        )

    def count_below(
        self, pairs: Groups, left_ranks: np.ndarray, right_ranks: np.ndarray
    ) -> np.ndarray:
        """Count the distinct pairs that sort before each given rank pair, which need not exist in this block."""
        left_indices = np.searchsorted(self.ranks, left_ranks)
        right_indices = np.searchsorted(self.ranks, right_ranks) * (
            np.searchsorted(self.ranks, left_ranks, "right") > left_indices
        )
        return np.searchsorted(
            pairs.keys[0], left_indices << self._name_bits | right_indices
        )

    def first_holders(self) -> np.ndarray:
        """Return the minimum document id for each distinct text."""
        return Groups(self.texts).reduce(np.minimum, self.doc_ids)

    def ranks_at(
        self, positions: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right ranks of the pairs at the given positions."""
        return (
            self.ranks[self.names[positions]],
            self.ranks[self.names[positions + offset]],
        )

    def as_rows(self, number: int, offset: int) -> pa.Table:
        """Serialise the block with a sample of its rank pairs for the next pass.

        A block with no remaining suffixes is still needed because it records which passages are identical.
        """
        columns = [
            self.doc_ids,
            self.slabs,
            self.starts,
            self.texts,
            self.lengths,
            self.names,
            self.ranks,
        ]
        return _serialise_block(
            number,
            0,
            columns,
            self.ranks_at(self.paired(offset)[::_SUFFIXES_PER_PROBE], offset),
        )

    @classmethod
    def load(cls, payload: bytes) -> "_Block":
        """Deserialise a block. Before the first sort it stores raw text, which is much smaller than the initial ranks."""
        depth, columns = payload[0], unpack(payload[1:])
        if not depth:
            return cls(*columns)
        *passage_columns, lengths, text = columns
        positions = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - depth)
        prefixes = _compute_initial_ranks(text.astype(np.uint8).tobytes(), depth)[
            positions
        ]
        groups = Groups(prefixes)
        rank_indices = np.full(len(text), _DISCARDED)
        rank_indices[positions] = groups.labels()
        return cls(*passage_columns, lengths, rank_indices, *groups.keys)


def _compute_initial_ranks(data: bytes, depth: int) -> np.ndarray:
    """Encode the first ``depth`` bytes of each suffix as an integer to use as its initial rank."""
    return (read_lanes(data, ">") >> 8 * (8 - depth)).view(np.int64)


def _encode_sort_keys(left_ranks: np.ndarray, right_ranks: np.ndarray) -> np.ndarray:
    """Encode rank pairs as order-preserving byte strings."""
    return np.stack([left_ranks, right_ranks], axis=1).astype(">u8").view("S16")[:, 0]


def _serialise_block(
    number: int,
    depth: int,
    columns: list[np.ndarray],
    sample: tuple[np.ndarray, np.ndarray],
) -> pa.Table:
    sample_keys = _encode_sort_keys(*sample).tolist()
    payload = bytes([depth]) + pack(columns)
    return pa.table(
        {
            "shard": [number],
            "payload": [payload],
            "probes": pa.array([sample_keys], pa.list_(pa.binary())),
        }
    )


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch], depth: int, offset: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for index, passages in enumerate(iter_chunks(batches, "text", limit)):
        encoded = passages["text"].combine_chunks().dictionary_encode()
        texts = encoded.dictionary.to_pylist()
        text_indices = encoded.indices.to_numpy().astype(np.int64)
        data = _join_texts(texts)
        starts = _text_starts(texts)
        source_columns = (
            passages[name].to_numpy() for name in ("doc_id", "slab", "start")
        )
        columns = [
            *source_columns,
            text_indices,
            np.diff(starts),
            np.frombuffer(data, np.uint8).astype(np.int64),
        ]
        prefixes = _compute_initial_ranks(data, depth)
        sample_positions = concat_ranges(starts[:-1], np.diff(starts) - depth - offset)[
            ::_SUFFIXES_PER_PROBE
        ]
        sample = prefixes[sample_positions], prefixes[sample_positions + offset]
        yield from _serialise_block(
            make_block_id(index), depth, columns, sample
        ).to_batches()


def _sort_pairs(
    blocks: DataFrame,
    offset: int,
    combine_fn: Callable[[_Block, np.ndarray, Groups], np.ndarray],
    reduce_fn: Callable[[int, Groups, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Range-partition and sort the rank pairs of all blocks, then send ``(pair, value)`` replies to each block.

    Args:
        combine_fn: Computes a map-side partial aggregate for each distinct pair in a block.
        reduce_fn: Takes a partition id, its sorted pairs and the partial aggregates. Returns a mask of the records
            that need a reply and a value for every record.
    """
    range_bounds = _compute_range_bounds(blocks)
    broadcast_bounds = blocks.sparkSession.sparkContext.broadcast(
        range_bounds.view(">i8").astype(np.int64).reshape(-1, 2).T
    )

    def partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["shard"].to_pylist(), batch["payload"]):
                block = _Block.load(payload.as_py())
                positions, groups = block.pairs(offset)
                left_ranks, right_ranks = block.ranks_of(groups)
                split_indices = block.count_below(groups, *broadcast_bounds.value)
                partition_ids = lengths_to_segment_ids(
                    np.diff(split_indices, prepend=0, append=len(groups))
                )
                source_columns = np.full(len(groups), block_id), np.arange(len(groups))
                yield from encode_packets(
                    partition_ids,
                    left_ranks,
                    right_ranks,
                    combine_fn(block, positions, groups),
                    *source_columns,
                ).to_batches()

    def reduce_partition(number: int, packets: pa.Table) -> pa.Table:
        left_ranks, right_ranks, partial_aggregates, block_ids, pair_indices = (
            decode_packets(packets, 5)
        )
        needs_reply, values = reduce_fn(
            number, Groups(left_ranks, right_ranks), partial_aggregates
        )
        return encode_packets(
            block_ids[needs_reply], pair_indices[needs_reply], values[needs_reply]
        )

    return map_shards(
        blocks.drop("probes").mapInArrow(partition_pairs, PACKET_SCHEMA),
        len(range_bounds) + 1,
        reduce_partition,
        PACKET_SCHEMA,
    )


def _compute_range_bounds(blocks: DataFrame) -> np.ndarray:
    """Estimate balanced range partition boundaries from a small sample of rank pairs per partition."""
    probes = blocks.select(explode("probes").alias("probe"))
    probe_count = probes.count()
    num_partitions = shard_count(
        blocks.sparkSession, probe_count * _SUFFIXES_PER_PROBE, _RANGE_SUFFIXES
    )
    if num_partitions == 1:
        return np.empty(0, "S16")
    sample = probes.sample(
        fraction=min(num_partitions * _PROBES_PER_RANGE / probe_count, 1.0), seed=0
    ).toArrow()
    keys = np.sort(np.array(sample["probe"].to_pylist(), "S16"))
    return keys[np.arange(1, num_partitions) * len(keys) // num_partitions]


def _count_occurrences(_: _Block, __: np.ndarray, groups: Groups) -> np.ndarray:
    return np.minimum(groups.sizes(), 2)


def _rerank(
    number: int, pairs: Groups, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign new ranks in pair order. Unique suffixes get no reply and are therefore discarded."""
    labels = pairs.labels()
    return (pairs.reduce(np.add, copies) > 1)[labels], number << 32 | labels


def _advance_block(
    number: int, payload: bytes, replies: pa.Table, offset: int, next_offset: int
) -> pa.Table:
    block = _Block.load(payload)
    positions, groups = block.pairs(offset)
    pair_indices, new_ranks = decode_packets(replies, 2)
    ranks = np.full(len(groups), _DISCARDED)
    ranks[pair_indices] = new_ranks
    has_rank = ranks != _DISCARDED
    rank_indices = np.full(len(block.names), _DISCARDED)
    rank_indices[positions] = np.where(has_rank, np.cumsum(has_rank) - 1, _DISCARDED)[
        groups.labels()
    ]
    return replace(block, names=rank_indices, ranks=ranks[has_rank]).as_rows(
        number, next_offset
    )


def _find_first_documents(
    block: _Block, positions: np.ndarray, groups: Groups
) -> np.ndarray:
    return groups.reduce(
        np.minimum, np.repeat(block.first_holders(), block.lengths)[positions]
    )


def _find_owners(
    _: int, pairs: Groups, first_documents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each substring's global minimum document id, replying only to blocks whose local minimum is larger."""
    min_doc_ids = pairs.reduce(np.minimum, first_documents)[pairs.labels()]
    return min_doc_ids < first_documents, min_doc_ids


def _find_duplicate_spans(
    _: int, payload: bytes, replies: pa.Table, offset: int, window: int
) -> pa.Table:
    """Return the spans of substrings that also occur in an earlier document, keyed by source slab."""
    block = _Block.load(payload)
    positions, groups = block.pairs(offset)
    pair_indices, earlier_doc_ids = decode_packets(replies, 2)
    min_doc_by_pair = _find_first_documents(block, positions, groups)
    min_doc_by_pair[pair_indices] = earlier_doc_ids
    min_doc_by_text = block.first_holders()
    text_offsets = lengths_to_offsets(block.lengths)
    duplicate_positions = positions[
        min_doc_by_pair[groups.labels()]
        < np.repeat(min_doc_by_text, block.lengths)[positions]
    ]
    starts, ends = merge_spans(duplicate_positions, duplicate_positions + window)

    # Remove only the duplicate spans from a text's first document, and the entire text from later documents.
    span_offsets = np.searchsorted(starts, text_offsets)
    is_duplicate_passage = block.doc_ids > min_doc_by_text[block.texts]
    span_counts = np.where(is_duplicate_passage, 1, np.diff(span_offsets)[block.texts])
    span_indices = concat_ranges(
        np.where(
            is_duplicate_passage, len(starts) + block.texts, span_offsets[block.texts]
        ),
        span_counts,
    )
    starts = np.append(starts, text_offsets[:-1])[span_indices]
    ends = np.append(ends, text_offsets[1:] - 1)[span_indices]
    shifts = np.repeat(block.starts - text_offsets[block.texts], span_counts)
    return encode_packets(
        np.repeat(block.slabs, span_counts), starts + shifts, ends + shifts
    )


def _remove_spans(slab: Slab, starts: np.ndarray, ends: np.ndarray) -> Fields:
    text_starts = _text_starts(slab.texts)
    starts, ends = merge_spans(starts, ends)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    spans = to_span_array(
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        text_indices,
        len(slab.texts),
    )
    kept_parts = [
        split_around_spans(text, removed_spans)
        for text, removed_spans in zip(slab.texts, spans.to_pylist())
    ]
    kept_bytes = [b"".join(parts) for parts in kept_parts]
    return {
        "n_bytes": [len(text) for text in slab.texts],
        "n_removed": [
            len(text) - len(deduplicated)
            for text, deduplicated in zip(slab.texts, kept_bytes)
        ],
        "removed_spans": spans,
        "kept_bytes": kept_bytes,
        "kept_text": [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in kept_parts
        ],
    }
