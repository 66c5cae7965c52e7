"""Sequential processing of sorted groups, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.plans.workers import ship_library

Batches = Iterator[pa.RecordBatch]
GroupMapper = Callable[[tuple, Batches], Batches]


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    mapper: GroupMapper,
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapper(key, batches)`` for each group, with its rows in ascending ``order``.

    Spark handles the shuffle and the sort, spilling as needed. Each group is streamed to Python one
    Arrow batch at a time, so it is never fully loaded into memory.
    """
    return map_partitioned_groups(df.repartition(*keys), keys, order, mapper, schema)


def map_partitioned_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    mapper: GroupMapper,
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_sorted_groups`, but without the shuffle. Each group must already be in one partition."""

    def map_partition(batches: Batches) -> Batches:
        for key, group in group_batches(batches, keys):
            yield from mapper(key, group)

    ship_library(df.sparkSession)
    return df.sortWithinPartitions(*keys, *order).mapInArrow(map_partition, schema)


def group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Group Arrow batches that are already sorted by ``keys``, like ``itertools.groupby``."""
    for key, keyed_batches in groupby(_split_by_key(batches, keys), itemgetter(0)):
        yield key, map(itemgetter(1), keyed_batches)


def _split_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever the key changes."""
    for batch in filter(len, batches):
        codes = [
            batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        boundaries = np.flatnonzero(np.diff(codes, axis=1).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                start, end - start
            )
