"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. The hashes of the
benchmark's word windows (n-grams) are broadcast. Tasks compute a rolling hash over each document and verify hash
matches by comparing the words. The documents are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, struct, when, xxhash64

from tickloom.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tickloom.llm.batches import (
    SPANS_TYPE,
    Fields,
    annotate,
    split_around_spans,
    to_span_array,
    unique_column_name,
    to_utf8,
)
from tickloom.llm.hashing import window_hashes
from tickloom.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from tickloom.plans.scratch import stage_as_parquet

MAX_INDEX_BYTES = 16 * 2**20

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_SLOTS_PER_WINDOW = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Flag the spans anywhere in each ``text`` that match ``window`` consecutive words of a benchmark item.

    Shorter items are matched as a single window, and items without words are ignored. Null text is treated as empty.
    Benchmark items are deduplicated. Items with a null id still produce hits but are omitted from ``item_ids``.
    Each input row produces exactly one output row.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        max_index_bytes: Maximum bytes of benchmark text per broadcast, which may be exceeded by the size of the
            longest item. A larger benchmark is partitioned, and the documents are scanned once per partition.

    Returns:
        ``docs`` with these columns added or replaced: ``n_words``, ``n_hit``, ``hit_spans``
        (merged half-open ranges of word indices) and ``item_ids`` (sorted strings).
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    previous_hits = (array().cast(SPANS_TYPE), array().cast("array<string>"))
    index = None
    for items in _parts(benchmark, max_index_bytes):
        if index is not None:
            docs = stage_as_parquet(docs)
            previous_hits = (col("hit_spans"), col("item_ids"))
            index.destroy()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(items, window))
        docs = annotate(
            docs,
            partial(_accumulate_hits, index),
            _CONTAMINATION_SCHEMA,
            "text",
            *previous_hits,
        )
    return docs


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove the contamination detected by :func:`find_contamination`, preserving the columns of ``docs``.

    Depending on ``remove``, either drop contaminated documents or delete each matched span from its first word
    through its last. Clean rows, including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    flagged_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"),
        benchmark,
        window,
        max_index_bytes,
    )
    if remove == "documents":
        return flagged_df.filter(col("n_hit") == 0).select("row.*")
    cleaned_df = annotate(
        flagged_df, _remove_spans, "rest string", "text", col("hit_spans")
    )
    temp_col = unique_column_name(docs, "rest")
    result_df = cleaned_df.select(
        "row.*", when(col("text").isNotNull(), col("rest")).alias(temp_col)
    )
    return result_df.withColumn("text", col(temp_col)).drop(temp_col)


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more hash partitions, checking their sizes before collecting any."""
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8("text").alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.length(to_utf8("item_id"))
    total_bytes, max_item_bytes = (
        value or 0 for value in items.agg(F.sum(item_bytes), F.max(item_bytes)).first()
    )
    num_partitions = max(math.ceil(total_bytes / max_bytes), 1)
    while True:
        partitioned_df = items.withColumn(
            "part", pmod(xxhash64("item_id", "text"), lit(num_partitions))
        )
        partition_sizes = partitioned_df.groupBy("part").agg(
            F.sum(item_bytes).alias("size")
        )
        if (
            num_partitions == 1
            or partition_sizes.filter(
                col("size") > max_bytes + max_item_bytes
            ).isEmpty()
        ):
            break
        num_partitions += num_partitions // 2
    for partition_id in range(num_partitions):
        yield partitioned_df.filter(col("part") == partition_id).toArrow()


class WindowIndex:
    """Benchmark word windows sorted by hash, with a prefilter table that rejects most non-matching hashes."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].to_pylist(), LOWER_ALPHANUMERIC_TABLE)
        item_window_lengths = np.minimum(words.counts, window)
        window_counts = np.where(
            words.counts > 0, words.counts - item_window_lengths + 1, 0
        )
        row_ids = lengths_to_segment_ids(window_counts)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        lengths = item_window_lengths[row_ids]
        word_hashes = words.hashes()
        self._lengths = sorted(set(item_window_lengths.tolist()) - {0})
        hashes = np.empty(len(starts), np.uint64)
        for length in self._lengths:
            hashes[lengths == length] = window_hashes(word_hashes, length)[
                starts[lengths == length]
            ]

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = row_ids[order].astype(np.int32)
        self._starts = words.spaced_starts[starts[order]].astype(np.uint32)
        self._ends = (words.spaced_starts[(starts + lengths)[order]] - 1).astype(
            np.uint32
        )
        self._spaced = words.spaced
        self._item_ids = items["item_id"].to_pylist()
        self._occupied = np.zeros(
            1 << (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool
        )
        self._occupied[self._slots(hashes)] = True

    def hits(
        self, words: Words
    ) -> Iterator[tuple[int, int, int, frozenset[str | None]]]:
        """Yield the text index, start word index, length and item ids of every verified window match."""
        word_hashes = words.hashes()
        lookup_items = cache(self._items_with)
        for length in self._lengths:
            hashes = window_hashes(word_hashes, length)
            starts = np.flatnonzero(self._occupied[self._slots(hashes)])
            entries = np.searchsorted(self._hashes, hashes[starts])
            row_ids = np.searchsorted(words.offsets, starts, "right") - 1
            is_hash_match = self._hashes.take(entries, mode="clip") == hashes[starts]
            is_candidate = is_hash_match & (
                starts + length <= words.offsets[row_ids + 1]
            )
            candidates = (
                values[is_candidate].tolist() for values in (row_ids, starts, entries)
            )
            for row_id, start, entry, phrase in zip(
                *candidates, words.phrases(starts[is_candidate], length)
            ):
                if item_ids := lookup_items(entry, phrase):
                    yield row_id, start, length, item_ids

    def _items_with(self, entry: int, phrase: bytes) -> frozenset[str | None]:
        """Return the ids of items containing ``phrase``, ruling out collisions among windows with ``entry``'s hash."""
        entries = range(
            entry, np.searchsorted(self._hashes, self._hashes[entry], "right")
        )
        matches = (
            i
            for i in entries
            if self._spaced[self._starts[i] : self._ends[i]] == phrase
        )
        return frozenset(self._item_ids[self._owners[i]] for i in matches)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & len(self._occupied) - 1).view(np.int64)


def _accumulate_hits(
    index: Broadcast,
    texts: list[bytes],
    known_spans: list[list[dict]],
    known_items: list[list[str]],
) -> Fields:
    """Merge the hits from one benchmark partition with those from previous partitions."""
    words = Words(texts, LOWER_ALPHANUMERIC_TABLE)
    # Leave a one-position gap between texts so that spans from adjacent texts are not merged.
    offsets = lengths_to_offsets(words.counts + 1)
    spans = [
        (base + span["start"], base + span["end"])
        for base, known in zip(offsets, known_spans)
        for span in known
    ]
    item_sets = [{frozenset(known)} for known in known_items]
    for row_id, start, length, item_ids in index.value.hits(words):
        spans.append((row_id + start, row_id + start + length))
        item_sets[row_id].add(item_ids)
    starts, ends = merge_spans(*np.array(spans, np.int64).reshape(-1, 2).T)
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(row_ids, ends - starts, len(texts)).astype(np.int64),
        "hit_spans": to_span_array(
            starts - offsets[row_ids], ends - offsets[row_ids], row_ids, len(texts)
        ),
        "item_ids": [sorted(frozenset().union(*sets) - {None}) for sets in item_sets],
    }


def _remove_spans(texts: list[bytes], word_spans: list[list[dict]]) -> Fields:
    words = Words(texts, LOWER_ALPHANUMERIC_TABLE)
    cleaned_texts = []
    for text, spans, word_offset, base in zip(
        texts, word_spans, words.offsets, words.text_starts
    ):
        starts, ends = words.starts[word_offset:], words.ends[word_offset:]
        byte_spans = [
            {"start": starts[span["start"]] - base, "end": ends[span["end"] - 1] - base}
            for span in spans
        ]
        cleaned_texts.append(b"".join(split_around_spans(text, byte_spans)))
    return {"rest": pa.array(cleaned_texts, pa.binary()).view(pa.string())}
