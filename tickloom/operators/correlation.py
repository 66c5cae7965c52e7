"""Return correlation and similarity between symbols. Results are exact; see :mod:`tickloom.plans.tiles` for scaling."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tickloom.functions.symbols import parse_symbol_list
from tickloom.operators.bars import minute_returns
from tickloom.plans.components import connected_components
from tickloom.plans.ranking import top_rows_per_group
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.tiles import MAX_BLOCK_SYMBOLS, ReturnTiles, Tile

# Number of pairs whose return series fit in one core's CPU cache.
_PAIR_BATCH_SIZE = 64
# Per-pair speedup of a matrix product over computing pairs individually.
_MATRIX_SPEEDUP = 30
_WATCHLIST_CHUNK_SIZE = 32


def watchlist_correlations(
    ticks: DataFrame,
    watchlists: DataFrame,
    min_minutes: int = 10,
    max_block_symbols: int = MAX_BLOCK_SYMBOLS,
) -> DataFrame:
    """Compute the Pearson correlation of minute returns for each pair of symbols that share a watchlist."""
    pairs = checkpoint_frame(_build_watchlist_pairs(watchlists))
    tiles = ReturnTiles(
        _filter_by_min_minutes(minute_returns(ticks), min_minutes), max_block_symbols
    )
    schema = "symbol string, partner string, common_minutes bigint, correlation double"
    return (
        tiles.compare_pairs(pairs, _correlate_partners, schema)
        .where(col("common_minutes") >= min_minutes)
        .join(pairs, ["symbol", "partner"])
        .withColumnsRenamed({"symbol": "symbol_a", "partner": "symbol_b"})
        .select("symbol_a", "symbol_b", "shared_lists", "common_minutes", "correlation")
    )


def comovement_groups(
    ticks: DataFrame,
    min_correlation: float = 0.6,
    min_minutes: int = 20,
    max_block_symbols: int = MAX_BLOCK_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, with an edge between symbols whose minute returns correlate strongly.

    Each tile emits a symbol's edge count and local component root rather than the edges themselves,
    so a densely correlated market costs no more than a sparse one.
    """
    tiles = ReturnTiles(
        _filter_by_min_minutes(minute_returns(ticks), min_minutes), max_block_symbols
    )
    link_symbols = partial(_link_symbols, min_correlation, min_minutes)
    tile_components = checkpoint_frame(
        tiles.compare_all(link_symbols, "node string, neighbour string, links bigint")
    )
    members = connected_components(tile_components.select("node", "neighbour"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_symbol"), F.count("*").alias("group_size")
    )
    connected_symbols = (
        tile_components.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(members, "node")
        .join(groups, "component")
        .withColumnRenamed("node", "symbol")
    )
    return (
        ticks.select("symbol")
        .distinct()
        .join(connected_symbols, "symbol", "left")
        .select(
            "symbol",
            coalesce("group_symbol", "symbol").alias("group_symbol"),
            "group_size",
            "links",
        )
        .fillna({"group_size": 1, "links": 0})
    )


def peer_symbols(
    ticks: DataFrame, peers: int = 5, max_block_symbols: int = MAX_BLOCK_SYMBOLS
) -> DataFrame:
    """Return each symbol's nearest neighbours by cosine similarity of minute returns.

    Most symbols' nearest peers are too weakly similar for locality-sensitive hashing to find, so every
    pair is scored and each tile emits its top ``peers`` candidates per symbol.
    """
    tiles = ReturnTiles(
        minute_returns(ticks).where(col("log_return") != 0), max_block_symbols
    )
    candidates = tiles.compare_all(
        partial(_find_nearest_peers, peers),
        "symbol string, peer string, similarity double",
    )
    ranked = top_rows_per_group(
        candidates, ["symbol"], [desc("similarity"), "peer"], peers
    )
    return ranked.select("symbol", "row_no", "peer", "similarity")


def _filter_by_min_minutes(returns: DataFrame, min_minutes: int) -> DataFrame:
    """Drop symbols that have too few returns to overlap with any other for ``min_minutes``."""
    with_counts = returns.withColumn(
        "minutes", F.count("*").over(Window.partitionBy("symbol"))
    )
    return with_counts.where(col("minutes") >= min_minutes)


def _build_watchlist_pairs(watchlists: DataFrame) -> DataFrame:
    """Return each pair of symbols that share a watchlist, with the number of lists they share.

    Identical lists are counted first and exploded only once. To avoid skew, long lists are split into chunks,
    each carrying the entries that follow it, so no single task generates all of a list's pairs.
    """
    size = F.size("entries")
    lists = watchlists.groupBy(
        sort_array(parse_symbol_list("symbols")).alias("entries")
    ).count()
    chunks = (
        lists.withColumn(
            "start",
            explode(when(size > 1, sequence(lit(1), size, lit(_WATCHLIST_CHUNK_SIZE)))),
        )
        .select(F.slice("entries", "start", size).alias("entries"), "count")
        .repartition("entries")
    )
    return (
        chunks.select(
            "*",
            posexplode(F.slice("entries", 1, _WATCHLIST_CHUNK_SIZE)).alias(
                "place", "symbol"
            ),
        )
        .select(
            "symbol",
            explode(F.slice("entries", col("place") + 2, size)).alias("partner"),
            "count",
        )
        .groupBy("symbol", "partner")
        .agg(F.sum("count").alias("shared_lists"))
    )


def _pearson(count, sum_x, sum_y, sum_xx, sum_yy, sum_xy) -> np.ndarray:
    """Compute correlations from sums over common minutes; NaN where either variance is within rounding error."""
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_x = sum_xx - sum_x**2 / count
        scatter_y = sum_yy - sum_y**2 / count
        tolerance = 4 * np.finfo(float).eps * count
        has_variance = (scatter_x > tolerance * sum_xx) & (
            scatter_y > tolerance * sum_yy
        )
        correlation = (sum_xy - sum_x * sum_y / count) / np.sqrt(scatter_x * scatter_y)
    return np.where(has_variance, correlation.clip(-1, 1), np.nan)


def _correlate_partners(tile: Tile) -> pa.RecordBatch:
    idx_a = pc.list_parent_indices(tile.partners).to_numpy()
    idx_b = pc.index_in(tile.partners.flatten(), tile.symbols).to_numpy()
    if len(idx_a) * _MATRIX_SPEEDUP < len(tile.symbols[tile.left]) * len(
        tile.symbols[tile.right]
    ):
        sums = _compute_pair_sums(tile, idx_a, idx_b)
    else:
        sums = _compute_tile_sums(tile)[
            :, np.minimum(idx_a, idx_b), np.maximum(idx_a, idx_b) - tile.right.start
        ]
    return pa.record_batch(
        {
            "symbol": tile.symbols.take(idx_a),
            "partner": tile.symbols.take(idx_b),
            "common_minutes": sums[0].astype(np.int64),
            "correlation": pa.array(_pearson(*sums), from_pandas=True),
        }
    )


def _compute_pair_sums(tile: Tile, idx_a: np.ndarray, idx_b: np.ndarray) -> np.ndarray:
    """Compute the :func:`_pearson` inputs for the given symbol pairs in a tile."""
    sums = np.zeros((6, len(idx_a)))
    for returns, mask in tile.days:
        for start in range(0, len(idx_a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            factors = _moment_factors(returns, mask, idx_a[batch], idx_b[batch])
            sums[:, batch] += [
                np.einsum("ij,ij->i", left, right) for left, right in factors
            ]
    return sums


def _compute_tile_sums(tile: Tile) -> np.ndarray:
    """Compute the :func:`_pearson` inputs for every pair of a left-block and a right-block symbol."""
    sums = np.zeros((6, len(tile.symbols[tile.left]), len(tile.symbols[tile.right])))
    for returns, mask in tile.days:
        for total, (x, y) in zip(
            sums, _moment_factors(returns, mask, tile.left, tile.right), strict=True
        ):
            total += x @ y.T
    return sums


def _moment_factors(
    returns: np.ndarray, mask: np.ndarray, left, right
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the factor pairs whose products, summed over minutes, give the :func:`_pearson` inputs."""
    x = returns[left]
    has_x = mask[left]
    y = returns[right]
    has_y = mask[right]
    return [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    ]


def _link_symbols(
    min_correlation: float, min_minutes: int, tile: Tile
) -> pa.RecordBatch:
    indices = np.arange(len(tile.symbols))
    left = indices[tile.left]
    right = indices[tile.right]
    sums = _compute_tile_sums(tile)
    is_edge = (
        (sums[0] >= min_minutes)
        & (_pearson(*sums) >= min_correlation)
        & (left[:, None] < right)
    )
    rows, columns = np.nonzero(is_edge)
    src, dst = left[rows], right[columns]
    degrees = np.bincount(np.concatenate([src, dst]), minlength=len(indices))
    linked = np.flatnonzero(degrees)
    roots = _find_component_roots(len(indices), src, dst)
    return pa.record_batch(
        {
            "node": tile.symbols.take(linked),
            "neighbour": tile.symbols.take(roots[linked]),
            "links": degrees[linked],
        }
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component within a tile."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_nearest_peers(peers: int, tile: Tile) -> pa.RecordBatch:
    indices = np.arange(len(tile.symbols))
    left = indices[tile.left]
    right = indices[tile.right]
    dot_products = np.zeros((len(left), len(right)))
    squared_norms = np.zeros(len(indices))
    for returns, _ in tile.days:
        dot_products += returns[tile.left] @ returns[tile.right].T
        squared_norms += np.einsum("ij,ij->i", returns, returns)
    cosines = (
        dot_products / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
    ).clip(-1, 1)
    if tile.left == tile.right:
        np.fill_diagonal(cosines, -np.inf)
        directions = [(left, right, cosines)]
    else:
        directions = [(left, right, cosines), (right, left, cosines.T.copy())]

    matches = [(indices[:0], indices[:0], squared_norms[:0])]
    for query_idx, candidate_idx, scores in directions:
        rows = np.arange(len(query_idx))
        # argmax returns the first maximum, so ties are broken by symbol sort order.
        for _ in range(min(peers, len(candidate_idx))):
            best = scores.argmax(axis=1)
            matches.append((query_idx, candidate_idx[best], scores[rows, best]))
            scores[rows, best] = -np.inf
    symbol, peer, similarity = map(np.concatenate, zip(*matches, strict=True))
    candidates = {
        "symbol": tile.symbols.take(symbol),
        "peer": tile.symbols.take(peer),
        "similarity": similarity,
    }
    return pa.record_batch(candidates).filter(np.isfinite(similarity))
