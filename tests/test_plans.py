"""Check the shared distributed algorithms against simple, single-task reference implementations."""

import math
import random
from itertools import accumulate, groupby
from operator import itemgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    desc,
    lag,
    lead,
    lit,
    nullif,
    sort_array,
    when,
)

from tests.awkward import LARGE_DATA_CONF
from tests.builders import make_df, values
from tests.compare import assert_same_rows
from tickloom.plans import components
from tickloom.plans.components import connected_components
from tickloom.plans.eigen import leading_components
from tickloom.plans.lookups import MAX_BROADCAST_SETTING, look_up, prefilter_by_keys
from tickloom.plans.quantiles import exact_percentiles
from tickloom.plans.scratch import checkpoint_root, scratch_path
from tickloom.plans.slices import SLICE_COLUMN, Fold, Slices, Span
from tickloom.plans.smoothing import with_exponential_averages
from tickloom.schemas import DOUBLE, LONG, STRING, build_schema
from tickloom.session import configured


@pytest.fixture
def skewed(spark):
    """Return 3,000 skewed rows: about two thirds share one key and about half share one time."""
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", f"k{n % 40}"]),
            rng.choice([500, rng.randrange(1000)]),
            n * 7919 % 101,
        )
        for n in range(3000)
    ]
    return make_df(
        spark, build_schema(id=LONG, key=STRING, time=LONG, value=LONG), rows
    )


@pytest.mark.usefixtures("as_if_large")
class TestSlices:
    def test_hot_key_is_split_across_slices(self, skewed):
        slice_sizes_df = (
            Slices(skewed, ["key"], ["time", "id"])
            .assign(skewed)
            .groupBy("key", SLICE_COLUMN)
            .count()
        )
        assert max(values(slice_sizes_df, "count")) < 150

    def test_running_aggregates_cross_slice_boundaries(self, skewed):
        window = Window.partitionBy("key").orderBy("time", "id")
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        frames = {
            Span.UP_TO: (start, 0),
            Span.BEFORE: (start, -1),
            Span.ONWARD: (0, end),
        }
        value = nullif(col("value"), lit(3))
        aggregates = {
            f"{func.__name__}_{span.name}": Fold(func, value, span)
            for func in (F.sum, F.min, F.max)
            for span in Span
        }
        expected_cols = {
            name: agg.aggregate(value).over(window.rowsBetween(*frames[agg.span]))
            for name, agg in aggregates.items()
        }
        sliced_df = Slices(skewed, ["key"], ["time", "id"]).running(
            skewed, **aggregates
        )
        assert_same_rows(
            sliced_df.drop(SLICE_COLUMN), skewed.withColumns(expected_cols)
        )

    def test_tied_rows_get_same_aggregate(self, skewed):
        slices = Slices(skewed, ["key"], ["time"], spread_ties_by="id")
        window = Window.partitionBy("key")
        value = col("value")
        sliced_df = slices.running(
            skewed, up=Fold(F.sum, value), down=Fold(F.sum, value, Span.ONWARD)
        )
        sort_orders = {"up": asc("time"), "down": desc("time")}
        expected_cols = {
            name: F.sum(value).over(window.orderBy(order))
            for name, order in sort_orders.items()
        }
        assert_same_rows(
            sliced_df.drop(SLICE_COLUMN), skewed.withColumns(expected_cols)
        )

    def test_lag_and_lead_cross_slice_boundaries(self, skewed):
        def build_lag_lead_cols(window):
            return {
                "before": lag("id", 3).over(window),
                "after": lead("id", 3).over(window),
            }

        sliced_df = Slices(skewed, ["key"], ["time", "id"], reach=3).with_neighbours(
            skewed, build_lag_lead_cols
        )
        expected_cols = build_lag_lead_cols(
            Window.partitionBy("key").orderBy("time", "id")
        )
        assert_same_rows(
            sliced_df.drop(SLICE_COLUMN), skewed.withColumns(expected_cols)
        )


class TestLookups:
    @pytest.fixture
    def labels(self, spark):
        return make_df(
            spark,
            build_schema(key=STRING, label=LONG),
            [("hot", 1), ("hot", 2), ("k3", 3), ("unused", 4)],
        )

    @pytest.mark.usefixtures("as_if_large")
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
    def test_salted_join_matches_unsalted_join(self, skewed, labels, how):
        assert_same_rows(
            look_up(skewed, labels, ["key"], how, spread_by="id"),
            skewed.join(labels, "key", how),
        )

    def test_prefilter_applies_for_small_key_set(self, skewed, labels):
        assert set(values(prefilter_by_keys(skewed, labels.select("key")), "key")) == {
            "hot",
            "k3",
        }

    @pytest.mark.usefixtures("as_if_large")
    def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(
        self, skewed, labels
    ):
        assert prefilter_by_keys(skewed, labels.select("key")) is skewed


@pytest.mark.parametrize("size_limit", ["0", "1000000"])
def test_percentiles_are_exact(spark, skewed, size_limit):
    signed_df = skewed.withColumn(
        "number", when(col("value") > 0, (col("time") - 100) * 10**15)
    )
    with configured(spark, {**LARGE_DATA_CONF, MAX_BROADCAST_SETTING: size_limit}):
        actual = values(
            exact_percentiles(
                signed_df,
                ["key"],
                "number",
                {"p1": 1, "p50": 50, "p99": 99, "p100": 100},
            )
        )
    non_null_rows = values(signed_df.dropna(), "key", "number")
    numbers_by_key = {
        key: [number for _, number in rows]
        for key, rows in groupby(non_null_rows, itemgetter(0))
    }
    assert actual == [
        (
            key,
            len(numbers),
            *(
                numbers[math.ceil(percent * len(numbers) / 100) - 1]
                for percent in (1, 50, 99, 100)
            ),
        )
        for key, numbers in numbers_by_key.items()
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(2).sample(range(1000), 45)
    chain, star = nodes[:40], nodes[40:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    components_df = connected_components(
        make_df(spark, build_schema(node=LONG, neighbour=LONG), edges)
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in groups) == sorted(
        [sorted(chain), sorted(star)]
    )


def test_edge_size_estimate_stays_bounded_across_iterations(spark, monkeypatch):
    size_estimates = []
    original_merge_targets = components._merge_targets

    def merge_targets_spy(edges_df, iteration):
        size_estimates.append(
            edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert size_estimates[-1] < 2**20
        return original_merge_targets(edges_df, iteration)

    monkeypatch.setattr(components, "_merge_targets", merge_targets_spy)
    chain_df = spark.range(60).select(
        col("id").alias("node"), (col("id") + 1).alias("neighbour")
    )
    assert values(
        connected_components(chain_df).groupBy("component").count(), "count"
    ) == [61]
    assert len(size_estimates) > 2


def test_exponential_averages_match_recurrence_across_blocks(spark):
    series = np.random.default_rng(3).lognormal(5, 2, 9000).tolist()
    alphas = {"fast": 0.9, "usual": 2 / 13, "slow": 0.001}
    series_df = make_df(
        spark,
        build_schema(key=STRING, step=LONG, value=DOUBLE),
        [("A", n, v) for n, v in enumerate(series)],
    )
    actual = (
        with_exponential_averages(series_df, ["key"], "step", col("value"), alphas)
        .toArrow()
        .sort_by("step")
    )
    for name, alpha in alphas.items():
        expected = list(
            accumulate(series, lambda acc, x, a=alpha: a * x + (1 - a) * acc)
        )
        np.testing.assert_allclose(actual[name], expected, rtol=1e-10)


def test_leading_components_finds_top_eigenpairs(spark):
    data = np.random.default_rng(4).standard_normal((300, 400)) + 0.5
    row_indices, col_indices = np.indices(data.shape).reshape(2, -1)
    entries_df = spark.createDataFrame(
        pa.table({"row": row_indices, "column": col_indices, "value": data.ravel()})
    )
    eigenvalues, weights_df = leading_components(
        entries_df, entries_df.groupBy("column").agg(avg("value").alias("mean")), 300, 3
    )
    eigenvectors = np.array(
        weights_df.toArrow().sort_by("column")["weights"].to_pylist()
    )
    scatter_matrix = 300 * np.cov(data.T, bias=True)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(scatter_matrix)[::-1][:3], rtol=1e-3
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(
        np.diag(eigenvectors.T @ scatter_matrix @ eigenvectors), eigenvalues
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        scratch_path(spark, "label").removeprefix("file:") for _ in range(2)
    )
    assert (
        first_path.startswith(spark.conf.get("spark.checkpoint.dir"))
        and first_path != second_path
    )


def test_configured_checkpoint_dir_overrides_spark_context_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert (
        checkpoint_root(spark)
        .removeprefix("file:")
        .startswith(spark.conf.get("spark.checkpoint.dir"))
    )
    assert checkpoint_root(spark) == checkpoint_root(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(fake_session)
