"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step every node merges into the neighbour with the lowest hash. This removes a constant fraction
of the nodes on average, so even a long chain converges in a logarithmic number of steps.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least, lit, struct, xxhash64

from tickloom.plans.scratch import stage_as_parquet

_ENDPOINT_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(node, neighbour)`` edges with a representative of its ``component``.

    The first step follows the input edge direction, so a star whose edges point to its centre contracts in one step.
    """
    # Stage as Parquet to get real size statistics. A checkpoint inherits the size estimate of its joins, a product
    # whose digit count would triple with every step until the estimate itself exhausts memory.
    labels = None
    for step in count():
        merges = stage_as_parquet(_merge_targets(edges, step))
        labels = (
            merges if labels is None else _apply_merges(labels, "component", merges)
        )
        contracted = _apply_merges(
            _apply_merges(edges, "node", merges), "neighbour", merges
        )
        edges = stage_as_parquet(
            contracted.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        if edges.isEmpty():
            return stage_as_parquet(labels.select("node", "component"))


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    node, neighbour = (
        struct(xxhash64(lit(step), col), F.col(col).alias("target"))
        for col in _ENDPOINT_COLUMNS
    )
    candidate = least(node, neighbour) if step else neighbour
    return (
        edges.select(
            candidate.alias("lowest"), explode(array(*_ENDPOINT_COLUMNS)).alias("end")
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("lowest")["target"].alias("component"))
    )


def _apply_merges(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets."""
    targets = merges.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    return (
        rows.join(targets, column, "left")
        .withColumn(column, coalesce("_target", column))
        .drop("_target")
    )
