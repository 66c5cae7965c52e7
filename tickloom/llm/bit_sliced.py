"""Exact top-k inner-product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A block of quantised vectors is stored as one bitmap per bit of each attribute. A query adds shifted copies of these
bitmaps with carry-save adders, producing bit-sliced scores for 64 rows per machine word. The top rows are selected
from the most significant slice downwards, and only their scores are decoded to integers.

Each (query batch, index block) pair, or tile, is searched independently and returns the top ``k`` rows per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tickloom.llm.arrays import lengths_to_segment_ids, concat_ranges
from tickloom.llm.exchange import StagedTable, shard_count
from tickloom.plans.scratch import stage_as_parquet
from tickloom.plans.workers import ship_library
from tickloom.session import get_shuffle_partitions

_BLOCK_SCHEMA = (
    "block long, ids array<long>, minima array<long>, bits long, slices binary"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_TILE_KEY = ["batch", "block"]
_BLOCK_COMPONENTS = 2**20
_QUERY_BLOCK_ROWS = 4096
_LARGEST_COMPONENT = 2.0**60
_SCORE_RANGE = (-(2**63), 2**63 - 1)
# Budget of bitmap words gathered per score bit, across all queries that are scored together.
_GATHERED_WORDS = 2**18


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of a table's valid vectors, stored as blocks of bitmaps in the shared checkpoint directory."""

    blocks: DataFrame
    block_count: int
    scale: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: float = 256,
        block_components: int = _BLOCK_COMPONENTS,
    ) -> "BitSlicedIndex":
        """Index ``(vec_id, embedding)`` rows, with each component ``x`` quantised to ``floor(scale * x)``.

        Other columns are not read. Rows with a null id, a null vector, or a null or non-finite component are dropped.
        Quantised components are clamped to [-2**60, 2**60], and shorter vectors are zero-padded. Rows are
        deduplicated by id, keeping the lexicographically greatest valid vector after quantisation.

        Args:
            block_components: Approximate number of components per block, and therefore per task.
        """
        ship_library(vectors.sparkSession)
        num_rows, dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
        num_blocks = max(math.ceil(num_rows * (dim or 1) / block_components), 1)
        blocks = _quantise_vectors(vectors, scale).withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks))
        )
        return cls(
            StagedTable(
                blocks.groupBy("block").applyInArrow(_bit_slice_block, _BLOCK_SCHEMA)
            ).rows,
            num_blocks,
            scale,
        )

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return up to ``k`` ``(query_id, rank, vec_id, score)`` rows per query, by highest integer inner product.

        Ties are broken by ascending ``vec_id``, and scores are clamped to the range of a long. Queries are
        ``(vec_id, embedding)`` rows, preprocessed as in :meth:`build`.

        Args:
            skip_own_id: Whether to exclude the indexed vector with the same id as the query.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = stage_as_parquet(_quantise_vectors(queries, self.scale))
        num_batches = shard_count(
            queries.sparkSession, queries.count(), _QUERY_BLOCK_ROWS
        )
        query_side = queries.withColumn(
            "batch", pmod(xxhash64("vec_id"), lit(num_batches))
        )
        query_side = query_side.withColumn(
            "block", explode(sequence(lit(0).cast("long"), lit(self.block_count - 1)))
        )
        index_side = self.blocks.withColumn(
            "batch", explode(sequence(lit(0).cast("long"), lit(num_batches - 1)))
        )
        # Tiles are small but compute-heavy, so the partition count must not be derived from data size.
        num_partitions = min(
            num_batches * self.block_count,
            max(get_shuffle_partitions(queries.sparkSession), self.block_count),
        )
        query_side, index_side = (
            df.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
            for df in (query_side, index_side)
        )
        matches = query_side.cogroup(index_side).applyInArrow(
            lambda a, b: _search_block(a, b, k, skip_own_id), _MATCH_SCHEMA
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    def quantise(x: Column) -> Column:
        return floor(
            greatest(
                least(x * scale, lit(_LARGEST_COMPONENT)), lit(-_LARGEST_COMPONENT)
            )
        )

    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # The comparison with infinity also filters out vectors with a null or NaN component.
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    return valid_df.groupBy("vec_id").agg(
        F.max(transform("embedding", quantise)).alias("vector")
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean mask into 64-bit words."""
    padded = np.pad(mask, [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _bit_slice_block(rows: pa.Table) -> pa.Table:
    """Sort a block by id and bit-slice each attribute's offset from its minimum."""
    rows = rows.sort_by("vec_id")
    attributes = _to_matrix(rows["vector"], 1).T
    minima = attributes.min(axis=1)
    offsets = attributes - minima[:, None]
    bit_width = max(int(offsets.max()).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps(offsets >> bit & 1 == 1) for bit in range(bit_width)]
    )
    block = {
        "ids": [rows["vec_id"].to_numpy()],
        "minima": [minima],
        "bits": [bit_width],
        "slices": [slices.tobytes()],
    }
    return pa.table({"block": rows["block"][:1], **block})


def _search_block(
    queries: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    for block in blocks.to_pylist():
        ids = np.array(block["ids"])
        minima = np.array(block["minima"])
        bit_width = block["bits"]
        slices = np.frombuffer(block["slices"], "<u8").reshape(
            bit_width * len(minima), -1
        )
        terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:1])])
        query_ids = queries["vec_id"].to_numpy()
        weights = _to_matrix(queries["vector"], len(minima))[:, : len(minima)]
        batch_size = max(_GATHERED_WORDS * 4 // slices.size, 1)
        for start in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = weights[start : start + batch_size]
            score_slices, corrections = _weighted_sums(terms, bit_width, batch)
            candidates = _pack_bitmaps((ids != batch_ids[:, None]) | (not skip_own_id))
            query_idx, row_idx = _top_k_rows(score_slices, candidates, k)
            scores = (
                _decode_scores(score_slices, query_idx, row_idx)
                + (corrections + batch.astype(object) @ minima)[query_idx]
            )
            matches.append(
                np.stack(
                    [
                        batch_ids[query_idx],
                        ids[row_idx],
                        scores.clip(*_SCORE_RANGE).astype(np.int64),
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _weighted_sums(
    terms: np.ndarray, bit_width: int, weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each query's weighted attribute sum as bit slices, least significant first, and an additive correction.

    Weights are encoded in non-adjacent form, which minimises the number of 1 and -1 digits. A -1 digit adds the
    attribute's complement, which exceeds its negation by a constant; the correction cancels that difference.

    Args:
        terms: The attributes' slices ordered by bit, followed by their complements and an all-zero bitmap.
    """
    num_queries, dim = weights.shape
    positions = np.arange(int(np.abs(3 * weights).max()).bit_length() + 1)[
        :, None, None
    ]
    positive = (3 * weights & ~weights) >> 1
    negative = (~(3 * weights) & weights) >> 1
    digits = np.stack([positive >> positions & 1, negative >> positions & 1]).astype(
        bool
    )

    sum_slices = []
    carries = np.empty((0, num_queries, terms.shape[1]), np.uint64)
    while len(sum_slices) < len(positions) + bit_width - 1 or len(carries):
        term_mask = np.zeros((num_queries, 2, bit_width, dim), bool)
        for bit in range(
            max(len(sum_slices) - len(positions) + 1, 0),
            min(len(sum_slices) + 1, bit_width),
        ):
            term_mask[:, :, bit] = digits[:, len(sum_slices) - bit].swapaxes(0, 1)
        query_idx, term_idx = np.nonzero(term_mask.reshape(num_queries, -1))
        counts = np.bincount(query_idx, minlength=num_queries)
        gather_idx = np.full(
            (counts.max(initial=0 if len(carries) else 1), num_queries), len(terms) - 1
        )
        gather_idx[concat_ranges(np.zeros_like(counts), counts), query_idx] = term_idx
        sum_slice, carries = _add_bitmaps(np.concatenate([terms[gather_idx], carries]))
        sum_slices.append(sum_slice)
    return sum_slices, -negative.astype(object).sum(axis=1) * (2**bit_width - 1)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add bitmaps at one bit position, returning its sum slice and the carries to the next. Overwrites the input."""
    carries = np.empty_like(bitmaps[: len(bitmaps) // 2])
    num_carries = 0
    while len(bitmaps) > 2:
        third = len(bitmaps) // 3
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = np.bitwise_and(a, b, out=carries[num_carries : num_carries + third])
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        c ^= a
        bitmaps = bitmaps[2 * third :]
        num_carries = num_carries + third
    if len(bitmaps) == 2:
        carries[num_carries] = bitmaps[0] & bitmaps[1]
    return np.bitwise_xor.reduce(bitmaps), carries


def _top_k_rows(
    score_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` candidates, breaking ties by lowest row index."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in reversed(score_slices):
        higher = selected | tied & bitmap
        within_k = np.bitwise_count(higher).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, higher, selected)
        tied = tied & np.where(within_k, ~bitmap, bitmap)
    masks = np.unpackbits(
        np.hstack([selected, tied]).view(np.uint8), axis=1, bitorder="little"
    ).view(bool)
    top_rows = [np.flatnonzero(mask)[:k] % (64 * candidates.shape[1]) for mask in masks]
    return lengths_to_segment_ids([len(rows) for rows in top_rows]), np.concatenate(
        top_rows
    )


def _decode_scores(
    score_slices: list[np.ndarray], query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode the selected scores from their bit slices as arbitrary-precision Python integers."""
    word = row_idx // 64
    bit = (row_idx % 64).view(np.uint64)
    return sum(
        (bitmap[query_idx, word] >> bit & 1).astype(object) << i
        for i, bitmap in enumerate(score_slices)
    )
