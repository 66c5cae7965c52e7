"""Exact substring deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, SPIRE 2010).

Each document is parsed against a reference made of all earlier documents. The reference is partitioned into blocks
by anchor hash (see :mod:`tickloom.llm.slabs`), which co-locates all passages that can share a full window. Other
blocks could only yield factors shorter than a window, so a passage is parsed against its own block only.

Each task builds a suffix array over its block and greedily factorises every passage against passages from earlier
documents. Factors at least one window long are duplicates. Greedy parsing can split a duplicate across two factors,
but never three, so windows that cross a factor boundary are also checked when the two factors combined are long
enough.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.arrays import Groups, merge_spans, lengths_to_offsets, concat_ranges
from tickloom.llm.batches import SPANS_TYPE, Fields, to_span_array
from tickloom.llm.exchange import (
    PACKET_SCHEMA,
    StagedTable,
    encode_packets,
    shard_count,
    assign_shards,
)
from tickloom.llm.hashing import mix64, window_hashes
from tickloom.llm.slabs import SLAB_BYTES, Runs, Slab, SlabbedCorpus, find_runs
from tickloom.llm.words import WHITESPACE_TABLE, Words

_OUTPUT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)
_PASSAGE_SCHEMA = (
    "block long, doc_id long, slab long, start long, length long, words binary"
)
_WORD_BYTES = 6
# Passages overlap, so this input size yields a block of about a million words when all of the text is duplicated.
_CORPUS_BYTES_PER_BLOCK = 3 * 2**19


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    slab_bytes: int = SLAB_BYTES,
    max_anchor_runs: int = 5000,
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Text is split on ASCII whitespace and words must match exactly. Sequences are matched against the original input
    and never cross document boundaries. The result is exact.

    Null text has no words, and long text is never truncated. Each input row produces one output row. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from matching.

    Args:
        docs: DataFrame with an integer ``doc_id`` column and a ``text`` column.
        slab_bytes: Bytes of text that a task holds in memory at a time.
        max_anchor_runs: Skew threshold. Runs of an anchor that occurs more often than this are split into single
            windows and partitioned by window hash.

    Returns:
        ``docs`` with the following columns added or replaced: ``n_words``, ``n_removed``, ``removed_spans``
        (maximal half-open ranges of word indices), and ``kept_text`` (the remaining words joined by single
        spaces).
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    corpus = SlabbedCorpus(docs, slab_bytes)
    blocks = shard_count(corpus.spark, corpus.text_bytes, _CORPUS_BYTES_PER_BLOCK)
    split_fn = partial(
        _split_passages,
        window=min_words,
        blocks=blocks,
        max_anchor_runs=max_anchor_runs,
    )
    passages_df = corpus.repeated_runs(
        partial(_find_word_runs, window=min_words),
        _WORD_BYTES * min_words / 3,
        split_fn,
        _PASSAGE_SCHEMA,
    )
    spans_df = passages_df.groupBy("block").applyInArrow(
        lambda block: _find_duplicate_spans(block, min_words), PACKET_SCHEMA
    )
    return corpus.annotate(StagedTable(spans_df).rows, _remove_spans, _OUTPUT_SCHEMA)


class Factors(NamedTuple):
    """Greedy parse in text order. Each factor copies ``lengths`` words from ``sources``; length 0 marks a literal."""

    starts: np.ndarray
    lengths: np.ndarray
    sources: np.ndarray


class ReferenceBlock:
    """Word-level suffix array for finding the longest match among passages from earlier documents.

    Attributes:
        starts, ends: Word offsets of each passage. Every passage is followed by a unique separator.
    """

    def __init__(self, passages: list[bytes], doc_ids: np.ndarray):
        words = Words(passages, WHITESPACE_TABLE)
        self.starts = words.offsets[:-1] + np.arange(len(passages))
        self.ends = self.starts + words.counts
        buffers = [None, pa.py_buffer(words.spaced_starts), pa.py_buffer(words.spaced)]
        encoded_words = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
        )
        num_distinct = len(passages) + len(encoded_words.dictionary)
        ranks = np.empty(len(words) + len(passages), np.int64)
        ranks[self.ends] = np.arange(len(passages))
        ranks[concat_ranges(self.starts, words.counts)] = (
            encoded_words.indices.to_numpy() + len(passages)
        )

        # Prefix doubling: level k ranks the 2**k words starting at each position; the last level ranks full suffixes.
        self._names = [ranks.astype(np.int32)]
        while num_distinct < len(ranks):
            groups = Groups(
                ranks * num_distinct + np.roll(ranks, -(1 << len(self._names) - 1))
            )
            ranks, num_distinct = groups.labels(), len(groups)
            self._names.append(ranks.astype(np.int32))
        self._suffixes = np.empty_like(ranks)
        self._suffixes[ranks] = np.arange(len(ranks))

        doc_ranks = np.repeat(Groups(doc_ids).labels(), words.counts + 1)[
            self._suffixes
        ].astype(np.int32)
        self._earlier_above = _find_previous_smaller(doc_ranks)
        self._earlier_below = (
            len(doc_ranks) - 1 - _find_previous_smaller(doc_ranks[::-1].copy())[::-1]
        )

    def longest_matches(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source offset of the longest match at each position.

        Only the nearest suffix from an earlier document in each direction of the suffix array needs checking.
        """
        ranks = self._names[-1][positions]
        best_lengths = np.zeros_like(positions)
        sources = positions.copy()
        for neighbours in (self._earlier_above[ranks], self._earlier_below[ranks]):
            rows = np.flatnonzero(
                (neighbours >= 0) & (neighbours < len(self._suffixes))
            )
            candidates = self._suffixes[neighbours[rows]]
            lengths = self._common_lengths(positions[rows], candidates)
            is_longer = lengths > best_lengths[rows]
            best_lengths[rows[is_longer]], sources[rows[is_longer]] = (
                lengths[is_longer],
                candidates[is_longer],
            )
        return best_lengths, sources

    def _common_lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        lengths = np.zeros_like(first)
        for level, ranks in reversed(list(enumerate(self._names[:-1]))):
            lengths += (ranks[first + lengths] == ranks[second + lengths]) * (
                1 << level
            )
        return lengths

    def parse(self) -> Factors:
        """Greedily factorise each passage from left to right by longest match, vectorised across passages."""
        cursors, ends, steps = self.starts, self.ends, []
        while len(cursors):
            lengths, sources = self.longest_matches(cursors)
            steps.append((cursors, lengths, sources))
            cursors = cursors + np.maximum(lengths, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        factors = np.concatenate(steps, axis=1) if steps else np.empty((3, 0), np.int64)
        return Factors(*factors[:, np.argsort(factors[0])])

    def duplicates(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximal spans covered by matches of at least ``window`` words."""
        starts, lengths, _ = self.parse()
        ends = starts + lengths
        range_starts = np.maximum(starts[:-1], starts[1:] - window) + 1
        counts = np.minimum(starts[1:], ends[1:] - window + 1) - range_starts
        boundary_windows = concat_ranges(
            range_starts, np.maximum(counts, 0) * (ends[:-1] == starts[1:])
        )
        starts = np.concatenate([starts, boundary_windows])
        lengths = np.concatenate([lengths, self.longest_matches(boundary_windows)[0]])
        is_duplicate = lengths >= window
        return merge_spans(
            starts[is_duplicate], starts[is_duplicate] + lengths[is_duplicate]
        )


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using a sparse table of range minima."""
    sparse_table = [values]
    while 1 << len(sparse_table) <= len(values):
        step = 1 << len(sparse_table) - 1
        minima = sparse_table[-1].copy()
        np.minimum(minima[step:], sparse_table[-1][:-step], out=minima[step:])
        sparse_table.append(minima)
    result = np.arange(-1, len(values) - 1)
    # Most results are nearby, so use exponential search: widen the range until it holds the result, then narrow it.
    active_rows = np.arange(len(values))
    rows_by_level = []
    for level, minima in enumerate(sparse_table):
        positions = result[active_rows]
        active_rows = active_rows[
            (positions >= 0) & (minima[np.maximum(positions, 0)] >= values[active_rows])
        ]
        result[active_rows] -= 1 << level
        rows_by_level.append(active_rows)
    for level, rows in reversed(list(enumerate(rows_by_level))):
        result[rows] -= (
            sparse_table[level][np.maximum(result[rows], 0)] >= values[rows]
        ) * (1 << level)
    return np.maximum(result, -1)


def _find_word_runs(slab: Slab, window: int) -> Runs:
    words = Words(slab.texts, WHITESPACE_TABLE)
    seed_length = max(window // 3, 1)
    seed_hashes = window_hashes(words.hashes(), seed_length)
    window_counts = np.maximum(words.counts - window + 1, 0) * slab.has_id
    return find_runs(
        lambda start, end: seed_hashes[start:end],
        window - seed_length + 1,
        words.offsets,
        window_counts,
    )


def _split_passages(
    slab: Slab,
    runs: Runs,
    totals: np.ndarray,
    window: int,
    blocks: int,
    max_anchor_runs: int,
) -> pa.Table:
    """Emit one passage per run, or one per window for runs with a skewed anchor.

    A passage that also occurs in an earlier document of the slab is already known to be a single factor. It is
    emitted with null ``words`` and partitioned by slab instead of by anchor, so each slab sends a block only one
    copy of a passage.
    """
    words = Words(slab.texts, WHITESPACE_TABLE)
    runs, parent_indices = runs.split(window)
    phrases, is_first = _find_first_occurrences(slab, words, runs, window)
    if (is_skewed := is_first & (totals[parent_indices] > max_anchor_runs)).any():
        runs, parent_indices = runs.split(np.where(is_skewed, 1, window))
        full_window_hashes = window_hashes(words.hashes(), window)[runs.starts]
        runs = runs._replace(
            anchors=np.where(
                is_skewed[parent_indices], full_window_hashes, runs.anchors
            )
        )
        phrases, is_first_after_split = _find_first_occurrences(
            slab, words, runs, window
        )
        is_first = is_first[parent_indices] & is_first_after_split
    slab_block = assign_shards(mix64(np.array([slab.number])), blocks)
    return pa.table(
        {
            "block": np.where(
                is_first, assign_shards(runs.anchors, blocks), slab_block
            ),
            "doc_id": slab.doc_ids[runs.owners],
            "slab": np.full(len(phrases), slab.number),
            # Leave a one-position gap between documents so that spans from adjacent documents are not merged.
            "start": runs.starts + runs.owners,
            "length": runs.windows + window - 1,
            "words": pc.if_else(pa.array(is_first), phrases, None),
        }
    )


def _find_first_occurrences(
    slab: Slab, words: Words, runs: Runs, window: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each run's text and a mask of the runs with no identical run in an earlier document of the slab."""
    phrases = pa.array(
        words.phrases(runs.starts, runs.windows + window - 1), pa.binary()
    )
    doc_ids = slab.doc_ids
    groups = Groups(pc.dictionary_encode(phrases).indices.to_numpy().astype(np.int64))
    return (
        phrases,
        groups.reduce(np.minimum, doc_ids[runs.owners])[groups.labels()]
        == doc_ids[runs.owners],
    )


def _find_duplicate_spans(passages: pa.Table, window: int) -> pa.Table:
    """Find duplicate spans in a block's passages and return them as packets keyed by slab."""
    has_words = passages["words"].is_valid().to_numpy()
    doc_ids, slab_ids, offsets, lengths = (
        passages[name].to_numpy() for name in ("doc_id", "slab", "start", "length")
    )
    block = ReferenceBlock(
        passages["words"].drop_null().to_pylist(), doc_ids[has_words]
    )
    starts, ends = block.duplicates(window)
    passage_indices = np.searchsorted(block.starts, starts, "right") - 1
    parsed_rows = np.flatnonzero(has_words)[passage_indices]
    known_duplicates = np.flatnonzero(~has_words)
    shifts = offsets[parsed_rows] - block.starts[passage_indices]
    return encode_packets(
        np.concatenate([slab_ids[parsed_rows], slab_ids[known_duplicates]]),
        np.concatenate([starts + shifts, offsets[known_duplicates]]),
        np.concatenate(
            [ends + shifts, offsets[known_duplicates] + lengths[known_duplicates]]
        ),
    )


def _remove_spans(slab: Slab, starts: np.ndarray, ends: np.ndarray) -> Fields:
    words = Words(slab.texts, WHITESPACE_TABLE)
    doc_offsets = lengths_to_offsets(words.counts + 1)
    starts, ends = merge_spans(starts, ends)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    # Each retained range runs from a document start or span end to the next span start or document end.
    kept_starts = np.sort(np.concatenate([doc_offsets[:-1], ends]))
    kept_lengths = np.sort(np.concatenate([doc_offsets[1:] - 1, starts])) - kept_starts
    kept_starts = kept_starts[kept_lengths > 0]
    kept_lengths = kept_lengths[kept_lengths > 0]
    kept_doc_indices = np.searchsorted(doc_offsets, kept_starts, "right") - 1
    phrases_by_doc = [[] for _ in slab.texts]
    for doc_index, phrase in zip(
        kept_doc_indices.tolist(),
        words.phrases(kept_starts - kept_doc_indices, kept_lengths),
    ):
        phrases_by_doc[doc_index].append(phrase)
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(
            doc_indices, ends - starts, len(phrases_by_doc)
        ).astype(np.int64),
        "removed_spans": to_span_array(
            starts - doc_offsets[doc_indices],
            ends - doc_offsets[doc_indices],
            doc_indices,
            len(phrases_by_doc),
        ),
        "kept_text": pa.array(
            [b" ".join(phrases) for phrases in phrases_by_doc], pa.binary()
        ).view(pa.string()),
    }
