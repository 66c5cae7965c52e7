"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Identical fingerprints are deduplicated first. The 64 bits are split into a few segments, so that two fingerprints
within the maximum Hamming distance are within a much smaller radius in at least one segment. Each fingerprint
enumerates that Hamming ball in every segment, probes the segment's table for candidates, and verifies them against
the full distance.

Each segment table is partitioned into *cells* by the segment's leading bits, and skewed cells are salted into
*parts*. A task processes a *tile*: a pair of parts whose cells are within the radius. It emits a spanning forest of
its matches instead of every matching pair.
"""

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.arrays import (
    bounded_slices,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from tickloom.llm.batches import Fields, annotate
from tickloom.llm.exchange import shard_count
from tickloom.llm.hashing import xxh64
from tickloom.llm.words import LOWER_WHITESPACE_TABLE, Words
from tickloom.plans.components import connected_components
from tickloom.plans.lookups import look_up, salted_join
from tickloom.plans.scratch import stage_as_parquet

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_CANDIDATES_AT_ONCE = 2**20


class Segment(NamedTuple):
    """A range of ``bits`` fingerprint bits starting at bit ``shift``, and its Hamming search radius."""

    shift: int
    bits: int
    radius: int


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text``, as a signed long.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. Text shorter than ``shingle_words`` words forms a single shingle.
    Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return annotate(
        docs,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "fingerprint long",
        "text",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row; other columns are not read.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Every match is found. Null and blank texts are matched like any other
    text, and duplicate rows are preserved. A row with a null id still connects its neighbours, but ``component_id``
    is null only if the component has no non-null id.
    """
    return group_fingerprints(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    If several rows share that id, only one is kept. Text is shuffled only if the keys to drop are too large to
    broadcast.
    """
    key = struct(
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    groups_df = near_duplicate_groups(
        docs.select(key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    is_canonical = col("key") == col("component_id")
    is_repeated = col("count") > 1
    duplicate_keys_df = stage_as_parquet(
        groups_df.groupBy(col("doc_id").alias("key"), "component_id")
        .count()
        .filter(~is_canonical | is_repeated)
    )
    keyed_df = docs.select(key.alias("key"), struct("*").alias("row"))
    unique_df = look_up(
        keyed_df, duplicate_keys_df.select("key", "count"), ["key"], "left", "key"
    ).filter(col("count").isNull())
    deduplicated_df = look_up(
        keyed_df,
        duplicate_keys_df.filter(is_canonical).select("key"),
        ["key"],
        "left_semi",
        "key",
    ).dropDuplicates(["key"])
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def group_fingerprints(
    rows: DataFrame, max_distance: int, part_rows: int = 200_000
) -> DataFrame:
    """Label ``(doc_id, fingerprint)`` rows with their ``component_id``.

    Only duplicated or matched fingerprints need a label lookup; every other row is its own component. The label
    table still grows with the corpus, so it is attached with a shuffle join.

    Args:
        part_rows: Approximate maximum number of fingerprints per table part. Each task holds two parts.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    rows = stage_as_parquet(rows.select("doc_id", "fingerprint"))
    distinct_df = stage_as_parquet(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components_df = connected_components(
        stage_as_parquet(
            _build_spanning_edges(
                distinct_df.select("fingerprint"), max_distance, part_rows
            )
        )
    )
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    matched_df = joined_df.filter(col("component").isNotNull() | (col("copies") > 1))
    members_df = stage_as_parquet(
        matched_df.select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("group"),
        )
    )
    min_ids_df = members_df.groupBy("group").agg(F.min("first_id").alias("least_id"))
    labels_df = salted_join(
        members_df, min_ids_df, ["group"], "left", spread_by="fingerprint"
    ).select("fingerprint", "least_id")
    labelled_df = salted_join(
        rows, labels_df, ["fingerprint"], "left", spread_by="doc_id"
    )
    return labelled_df.select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> Fields:
    words = Words(texts, LOWER_WHITESPACE_TABLE)
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_lengths + 1, 0)
    doc_indices = lengths_to_segment_ids(shingle_counts)
    word_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    byte_starts = words.spaced_starts[word_starts]
    hashes = xxh64(
        words.spaced,
        byte_starts,
        words.spaced_starts[word_starts + shingle_lengths[doc_indices]]
        - 1
        - byte_starts,
    )
    bin_offsets = doc_indices * 256
    byte_planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + plane, minlength=256 * len(texts)).reshape(-1, 256)
        for plane in byte_planes
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        ).view("<i8")[:, 0]
    }


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the segments that minimise expected probes and candidates. Larger corpora get fewer, wider segments.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``, so every matching pair is within the radius
    in at least one segment.
    """

    def build_segments(count: int) -> list[Segment]:
        widths = [(64 + i) // count for i in range(count)]
        return [
            Segment(sum(widths[:i]), widths[i], (max_distance + 1 + i) // count - 1)
            for i in range(count)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        probes = (
            sum(math.comb(s.bits, flips) for flips in range(s.radius + 1))
            for s in segments
        )
        return sum(
            count * (1 + num_fingerprints / 2**s.bits)
            for count, s in zip(probes, segments)
        )

    return min(map(build_segments, range(1, max_distance + 2)), key=estimate_cost)


def hamming_ball(bits: int, radius: int) -> list[int]:
    """Return all bit masks of width ``bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in flipped)
        for n in range(radius + 1)
        for flipped in combinations(range(bits), n)
    ]


def _build_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, part_rows: int
) -> DataFrame:
    """Return ``(node, neighbour)`` edges over distinct fingerprints that preserve the match graph's components."""
    num_fingerprints = fingerprints_df.count()
    segments = plan_segments(num_fingerprints, max_distance)
    num_cells = shard_count(
        fingerprints_df.sparkSession, 2 * num_fingerprints, part_rows
    )
    cell_bits = min(
        (num_cells - 1).bit_length(), *(segment.bits for segment in segments)
    )

    def find_tile_edges(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        segment, low_cell, _, high_cell, _ = (value.as_py() for value in tile_key)
        shift, bits, radius = segments[segment]
        residual_segment = Segment(
            shift, bits - cell_bits, radius - (low_cell ^ high_cell).bit_count()
        )
        rows = rows.sort_by("fingerprint")
        values = rows["fingerprint"].to_numpy()
        in_table = rows["in_table"].to_numpy()
        is_probe = in_table if tile_key[1:3] == tile_key[3:] else ~in_table
        roots = link_rows(
            values,
            np.flatnonzero(in_table),
            np.flatnonzero(is_probe),
            residual_segment,
            max_distance,
        )
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table(
            {"node": values[non_roots], "neighbour": values[roots[non_roots]]}
        )

    tiles_df = _replicate_to_tiles(fingerprints_df, segments, cell_bits, part_rows)
    grouped = tiles_df.groupBy(
        "segment", "low_cell", "low_part", "high_cell", "high_part"
    )
    return grouped.applyInArrow(find_tile_edges, "node long, neighbour long")


def _replicate_to_tiles(
    fingerprints_df: DataFrame, segments: list[Segment], cell_bits: int, part_rows: int
) -> DataFrame:
    """Replicate each fingerprint to every tile (pair of parts to compare) that includes its own part."""
    cells = (
        shiftright("fingerprint", s.shift + s.bits - cell_bits).bitwiseAND(
            2**cell_bits - 1
        )
        for s in segments
    )
    assignments_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*cells)).alias("segment", "cell")
    )
    part_counts_df = assignments_df.groupBy("segment", "cell").agg(
        ceil(F.count("*") / part_rows).alias("parts")
    )
    skewed_cells_df = stage_as_parquet(part_counts_df.filter(col("parts") > 1))

    def with_part_counts(rows: DataFrame) -> DataFrame:
        return look_up(
            rows, skewed_cells_df, ["segment", "cell"], "left", spread_by="fingerprint"
        ).fillna({"parts": 1})

    source_part = struct("cell", pmod(xxhash64("fingerprint"), "parts").alias("part"))
    hamming_balls = array(
        *(lit(hamming_ball(cell_bits, s.radius)).cast("array<long>") for s in segments)
    )
    neighbour_cells = transform(
        hamming_balls[col("segment")], lambda mask: mask.bitwiseXOR(col("cell"))
    )
    replicated_df = with_part_counts(assignments_df).select(
        "fingerprint",
        "segment",
        source_part.alias("own"),
        explode(neighbour_cells).alias("cell"),
    )
    replicated_df = with_part_counts(replicated_df).withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    low, high = (func("own", struct("cell", "part")) for func in (least, greatest))
    return replicated_df.select(
        "fingerprint",
        "segment",
        (col("own") == low).alias("in_table"),
        *(low[name].alias(f"low_{name}") for name in ("cell", "part")),
        *(high[name].alias(f"high_{name}") for name in ("cell", "part")),
    )


def link_rows(
    values: np.ndarray,
    build_rows: np.ndarray,
    probes: np.ndarray,
    segment: Segment,
    max_distance: int,
) -> np.ndarray:
    """Match ``probes`` against a table of ``build_rows`` and return the smallest row index in each row's component."""
    roots = np.arange(len(values))
    if not len(build_rows):
        return roots
    keys = values.view(np.uint64) >> segment.shift & (1 << segment.bits) - 1
    table = _SegmentTable(keys, build_rows)
    probes = probes[np.argsort(keys[probes])]
    for mask in hamming_ball(segment.bits, segment.radius):
        probe_rows, buckets = table.find(probes, keys[probes] ^ np.uint64(mask))
        while len(probe_rows):
            batch_size, first, second = table.fetch(probe_rows, buckets)
            is_match = (
                np.bitwise_count((values[first] ^ values[second]).view(np.uint64))
                <= max_distance
            )
            _unite(roots, first[is_match], second[is_match])
            probe_rows = probe_rows[batch_size:]
            buckets = buckets[batch_size:]
            if len(probe_rows):
                table.skip_group(
                    roots == np.bincount(roots[probe_rows[:batch_size]]).argmax()
                )
    return roots


class _SegmentTable:
    """Lookup table of rows bucketed by segment value.

    A large group of near-duplicates can fill entire buckets. Once connected, its members no longer need to be
    compared with each other, so they can be moved to the end of each bucket and skipped when another member probes it.
    """

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self._rows = rows[np.argsort(keys[rows])]
        self._starts = np.flatnonzero(run_start_mask(keys[self._rows]))
        self._keys, self._sizes = keys[self._rows[self._starts]], np.diff(
            self._starts, append=len(rows)
        )
        self._is_member, self._outsiders = np.zeros(len(keys), bool), self._sizes

    def find(
        self, probe_rows: np.ndarray, probe_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe rows whose key is in the table, and their bucket indices."""
        buckets = np.minimum(
            np.searchsorted(self._keys, probe_keys), len(self._keys) - 1
        )
        hits = np.flatnonzero(self._keys[buckets] == probe_keys)
        return probe_rows[hits], buckets[hits]

    def fetch(
        self, probe_rows: np.ndarray, buckets: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the number of probe rows that fit in one batch, and the probe and candidate row of each pair."""
        counts = np.where(
            self._is_member[probe_rows], self._outsiders[buckets], self._sizes[buckets]
        )
        batch = next(bounded_slices(counts, _CANDIDATES_AT_ONCE))
        candidates = self._rows[
            concat_ranges(self._starts[buckets[batch]], counts[batch])
        ]
        return batch.stop, np.repeat(probe_rows[batch], counts[batch]), candidates

    def skip_group(self, is_member: np.ndarray) -> None:
        """Exclude pairs within this connected component from subsequent fetches."""
        in_group = is_member[self._rows]
        self._is_member, self._outsiders = is_member, np.add.reduceat(
            ~in_group, self._starts
        )
        self._rows = self._rows[
            np.argsort(
                2 * lengths_to_segment_ids(self._sizes) + in_group, kind="stable"
            )
        ]


def _unite(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Merge the union-find sets of each row pair in place, so every row points to the smallest row in its set."""
    while (roots_differ := roots[first] != roots[second]).any():
        first = roots[first[roots_differ]]
        second = roots[second[roots_differ]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots != (compressed := roots[roots])).any():
            roots[:] = compressed
