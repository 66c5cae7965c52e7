"""Tests for bit-sliced vector search against a brute-force reference using arbitrary-precision integers."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from tickloom.llm.bit_sliced import BitSlicedIndex

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [9.0]),
]


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).withColumn("block", lit("mine"))


def brute_force_top_k(rows, query_ids, k):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    matches = []
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, quantised[query_id], v)), n)
            for n, v in quantised.items()
            if n != query_id
        ]
        matches += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


@pytest.mark.parametrize(
    ("spread", "block_components", "k"),
    [(1.0, 2**20, 5), (0.004, 700, 5), (1e6, 1500, 3), (1.0, 700, 1000)],
    ids=["usual", "mostly ties", "huge components", "fewer rows than k"],
)
def test_search_matches_brute_force(spark, spread, block_components, k):
    rng = random.Random(k)
    ids = rng.sample(range(-200, 400), 300)
    rows = [
        (n, [rng.uniform(-spread, spread) for _ in range(rng.choice([9, 9, 9, 4]))])
        for n in ids
    ]
    rows += [
        (500, []),
        (510, [0.0] * 9),
        (520, rows[0][1]),
        (530, rows[0][1]),
        (540, [spread] * 12),
    ]
    vectors = make_vectors_df(spark, [*rows, *rows[-3:], *INVALID_VECTORS])
    actual = BitSlicedIndex.build(vectors, 256, block_components).search(
        vectors.filter("vec_id % 10 = 0"), k
    )
    assert sorted(actual.collect()) == brute_force_top_k(
        rows, sorted(n for n, _ in rows if n % 10 == 0), k
    )


def test_skip_own_id_controls_self_matches(spark):
    vectors = make_vectors_df(spark, [(1, [1.0, -0.001])])
    index = BitSlicedIndex.build(vectors)
    assert index.search(vectors, 5).collect() == []
    assert index.search(vectors, 5, skip_own_id=False).collect() == [
        (1, 1, 1, 256**2 + 1)
    ]


def test_large_components_are_scored_and_saturate_only_on_overflow(spark):
    vectors = make_vectors_df(
        spark,
        [(0, [1.0, 0.5]), (1, [1e12, -1e12]), (2, [1e30, 0.0]), (3, [-1e300, 0.0])],
    )
    actual = (
        BitSlicedIndex.build(vectors).search(vectors.filter("vec_id = 0"), 5).collect()
    )
    assert sorted(actual) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 128 * 256 * 10**12),
        (0, 3, 3, -(2**63)),
    ]


def test_empty_index_or_queries_return_no_matches(spark):
    vectors = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert BitSlicedIndex.build(empty_df).search(vectors, 5).collect() == []
    assert BitSlicedIndex.build(vectors).search(empty_df, 5).collect() == []
