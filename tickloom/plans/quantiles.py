"""Exact quantiles per group, without a full sort or collecting a whole group in one place.

A histogram identifies the bucket containing each quantile and the number of values before that bucket. A second
scan then filters to those buckets and ranks only their values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, log1p, signum, when

from tickloom.plans.barriers import compute_once
from tickloom.plans.lookups import look_up, prefilter_by_keys
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.slices import Fold, Slices

BUCKET_COLUMN = "_bucket"

# Log-scale buckets are about 3% wide, so fewer than 3,000 of them cover the full 64-bit range.
_BUCKETS_PER_LOG = 32


def with_bucket(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` with the histogram bucket of a 64-bit value, or null if the value is null."""
    bucket = (
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _BUCKETS_PER_LOG
    )
    return compute_once(
        compute_once(df, **{value_col: col(value_col)}),
        **{BUCKET_COLUMN: bucket.cast("int")}
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's non-null count (``known``) and each percentile ``p``, at rank ``ceil(p * known / 100)``.

    Args:
        histogram: The ``count`` per group and ``BUCKET_COLUMN``, if the caller has already computed it.
    """
    bucketed = with_bucket(df.select(*keys, value_col), value_col).filter(
        col(BUCKET_COLUMN).isNotNull()
    )
    bucket_key = [*keys, BUCKET_COLUMN]
    counts = (
        bucketed.groupBy(*bucket_key).count()
        if histogram is None
        else histogram.filter(col(BUCKET_COLUMN).isNotNull())
    )
    target_ranks = checkpoint_frame(_locate_percentile_ranks(counts, keys, percentiles))
    candidates = checkpoint_frame(
        prefilter_by_keys(bucketed, target_ranks.select(bucket_key))
        .groupBy(*bucket_key, value_col)
        .count()
    )
    ranked = Slices(candidates, bucket_key, [value_col]).running(
        candidates, _reached=Fold(F.sum, col("count"))
    )
    agg_exprs = (
        F.min(when(col("_percent") == p, col(value_col))).alias(name)
        for name, p in percentiles.items()
    )
    return (
        look_up(ranked, target_ranks, bucket_key, "inner", spread_by=value_col)
        .filter(col("_reached") >= col("_place"))
        .groupBy(*keys, "known")
        .agg(*agg_exprs)
    )


def _locate_percentile_ranks(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group and percentile, with the bucket containing it and its rank within that bucket."""
    group_window = Window.partitionBy(*keys)
    count = col("count")
    rank_in_group = expr("(_percent * known + 99) div 100")
    return (
        histogram.withColumn("known", F.sum(count).over(group_window))
        .withColumn(
            "_before", F.sum(count).over(group_window.orderBy(BUCKET_COLUMN)) - count
        )
        .withColumn("_percent", explode(lit(list(percentiles.values()))))
        .withColumn("_place", rank_in_group - col("_before"))
        .filter(col("_place").between(1, count))
        .select(*keys, "known", BUCKET_COLUMN, "_percent", "_place")
    )
