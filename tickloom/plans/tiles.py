"""Pairwise comparison of return series without materialising a row for every symbol pair and minute.

Symbols are hashed into blocks, and each pair of blocks forms a *tile*. Spark streams each tile its symbols'
series one day at a time; the task compares them by matrix multiplication and emits only the results.
Task memory depends only on the block size, not on the total number of symbols or the length of the history.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    hour,
    inline,
    least,
    lit,
    minute,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tickloom.functions.clock import utc_date
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.sweeps import Batches, group_batches, map_partitioned_groups

# Limits a tile's pairwise statistics to a few matrices of 32 MB each.
MAX_BLOCK_SYMBOLS = 2048

_TILE_KEY = ["low_block", "high_block"]
_TILES_PER_CORE = 2


@dataclass(frozen=True)
class Tile:
    """The input data for comparing one pair of blocks.

    Attributes:
        symbols: The symbols of both blocks, each block in ascending order.
        left: The index range of the first block in ``symbols``.
        right: The index range of the second block; equal to ``left`` when a block is paired with itself.
        partners: For each symbol, the symbols to compare it with, if explicit pairs were given.
        days: Per day, a symbols-by-minutes matrix of returns (0 if missing) and a mask (1 if present).
    """

    symbols: pa.Array
    left: slice
    right: slice
    partners: pa.ListArray
    days: Iterator[tuple[np.ndarray, np.ndarray]]


class ReturnTiles:
    """Minute returns, packed into one row per symbol and day for distribution to tiles."""

    def __init__(
        self, returns_df: DataFrame, max_block_symbols: int = MAX_BLOCK_SYMBOLS
    ):
        minute_of_day = (hour("window_start") * 60 + minute("window_start")).cast(
            "short"
        )
        self._days = checkpoint_frame(
            returns_df.groupBy("symbol", utc_date("window_start").alias("day"))
            .agg(
                collect_list(struct(minute_of_day.alias("minute"), "log_return")).alias(
                    "points"
                )
            )
            .select("symbol", "day", "points.minute", "points.log_return")
        )
        self._symbols = self._days.select("symbol").distinct()
        symbol_count = self._symbols.count()
        target_blocks = math.isqrt(
            2
            * _TILES_PER_CORE
            * returns_df.sparkSession.sparkContext.defaultParallelism
        )
        self._blocks = max(
            math.ceil(symbol_count / max_block_symbols),
            min(target_blocks, symbol_count // 32),
            1,
        )

    def compare_all(
        self, compare: Callable[[Tile], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Run ``compare`` on every tile, covering each pair of symbols exactly once."""
        members_df = self._symbols.withColumn(
            "partners", lit(None).cast("array<string>")
        )
        tiled_df = (
            self._days.unionByName(members_df, allowMissingColumns=True)
            .withColumn("other_block", explode(sequence(lit(0), lit(self._blocks - 1))))
            .withColumns(self._tile(self._block("symbol"), col("other_block")))
            .drop("other_block")
        )
        return self._run(tiled_df, compare, schema)

    def compare_pairs(
        self,
        pairs_df: DataFrame,
        compare: Callable[[Tile], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Run ``compare`` for distinct ``(symbol, partner)`` pairs, sending each tile only the symbols it needs."""
        pair_members = array(
            struct("symbol", "partner"),
            struct(col("partner").alias("symbol"), lit(None).alias("partner")),
        )
        members_df = checkpoint_frame(
            pairs_df.withColumns(
                self._tile(self._block("symbol"), self._block("partner"))
            )
            .select(*_TILE_KEY, inline(pair_members))
            .groupBy(*_TILE_KEY, "symbol")
            .agg(collect_list("partner").alias("partners"))
        )
        series_df = self._days.join(members_df.drop("partners"), "symbol")
        return self._run(
            series_df.unionByName(members_df, allowMissingColumns=True), compare, schema
        )

    def _block(self, symbol_column: str) -> Column:
        return pmod(xxhash64(symbol_column), lit(self._blocks)).cast("int")

    @staticmethod
    def _tile(block: Column, other_block: Column) -> dict[str, Column]:
        return {
            "low_block": least(block, other_block),
            "high_block": greatest(block, other_block),
        }

    def _run(
        self,
        tiled_df: DataFrame,
        compare: Callable[[Tile], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        # Use one partition per tile: tiles are few and expensive, so hash partitioning would cause skew.
        tile_id = shiftright(col("high_block") * (col("high_block") + 1), 1) + col(
            "low_block"
        )
        df = tiled_df.withColumn("block", self._block("symbol")).repartitionById(
            math.comb(self._blocks + 1, 2), tile_id
        )
        return map_partitioned_groups(
            df,
            _TILE_KEY,
            ["day", "block", "symbol"],
            partial(_process_tile, compare),
            schema,
        )


def _process_tile(
    compare: Callable[[Tile], pa.RecordBatch], key: tuple, batches: Batches
) -> Batches:
    """Build a tile and run ``compare`` on it. Membership rows have a null day, so they sort first."""
    low_block, high_block = key
    days = (
        pa.concat_batches(list(day_batches))
        for _, day_batches in group_batches(batches, ["day"])
    )
    members = next(days)
    symbols = members["symbol"]
    left = slice(0, int(np.count_nonzero(members["block"].to_numpy() == low_block)))
    right = left if low_block == high_block else slice(left.stop, len(symbols))
    yield compare(
        Tile(
            symbols,
            left,
            right,
            members["partners"],
            (_build_day_matrices(day, symbols) for day in days),
        )
    )


def _build_day_matrices(
    batch: pa.RecordBatch, symbols: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    row_idx = np.repeat(
        pc.index_in(batch["symbol"], symbols).to_numpy(),
        batch["minute"].value_lengths().to_numpy(),
    )
    minutes = batch["minute"].flatten().to_numpy()
    minute_to_column = np.cumsum(np.bincount(minutes) > 0) - 1
    returns, mask = np.zeros((2, len(symbols), minute_to_column[-1] + 1))
    returns[row_idx, minute_to_column[minutes]] = (
        batch["log_return"].flatten().to_numpy()
    )
    mask[row_idx, minute_to_column[minutes]] = 1
    return returns, mask
