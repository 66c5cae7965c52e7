"""Tests for SimHash fingerprinting and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_overlapping_corpus,
    random_text,
    words_of,
)
from tickloom.llm import simhash
from tickloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    plan_segments,
)
from tickloom.plans.lookups import MAX_BROADCAST_SETTING
from tickloom.session import configured


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_clusters(rows, max_distance):
    fingerprints = np.array([fingerprint for _, fingerprint in rows]).view(np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(rows))
    while (
        labels != (propagated := np.where(adjacency, labels, len(rows)).min(axis=1))
    ).any():
        labels = propagated
    members = {
        label: [rows[i][0] for i in np.flatnonzero(labels == label)]
        for label in set(labels)
    }
    return Counter(
        (*row, min(set(members[label]) - {None}, default=None))
        for row, label in zip(rows, labels)
    )


def count_broadcast_rows(plan):
    node_rows = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "BroadcastExchange"
        else 0
    )
    return node_rows + sum(
        count_broadcast_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_near_duplicate_groups_match_brute_force(spark):
    long_text = random_text(random.Random(0), 30_000)
    rows = [
        *make_overlapping_corpus(seed=8),
        (1000, long_text),
        (1001, f"{long_text.lower()} tail"),
        (None, "alone without an id"),
    ]
    actual = near_duplicate_groups(
        make_documents_df(spark, rows).withColumn("fingerprint", lit("mine"))
    ).collect()
    assert Counter(map(tuple, actual)) == reference_clusters(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows], 4
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("max_distance", "planned_for"), [(4, 10**7), (4, 10**11), (7, 10**3)]
)
def test_clustering_handles_transitive_matches_and_skewed_buckets(
    spark, monkeypatch, max_distance, planned_for
):
    monkeypatch.setattr(
        "tickloom.llm.simhash.plan_segments",
        lambda *_: plan_segments(planned_for, max_distance),
    )
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(60)] + [
        rng.getrandbits(30) for _ in range(500)
    ]
    while len(fingerprints) < 1500:
        flipped_bits = rng.sample(
            range(64), rng.choice([0, 1, max_distance, max_distance, max_distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    rows = list(
        zip(rng.sample(range(5000), len(fingerprints)), map(signed, fingerprints))
    )
    clusters_df = group_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), max_distance, 300
    )
    assert Counter(map(tuple, clusters_df.collect())) == reference_clusters(
        rows, max_distance
    )


def test_cluster_ids_are_not_broadcast(spark):
    rng = random.Random(3)
    fingerprints = [rng.getrandbits(64) for _ in range(900)]
    fingerprints += (
        fingerprints[:300]
        + [value ^ 1 for value in fingerprints[200:600]]
        + fingerprints[:1] * 500
    )
    rows = [
        (None if i % 7 == 0 else i, signed(value))
        for i, value in enumerate(fingerprints)
    ]
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        clusters_df = group_fingerprints(
            spark.createDataFrame(rows, "doc_id long, fingerprint long"), 4
        )
        assert Counter(map(tuple, clusters_df.collect())) == reference_clusters(rows, 4)
        # Only the single hot key may be broadcast, to each side of the two joins.
        assert (
            count_broadcast_rows(clusters_df._jdf.queryExecution().executedPlan()) <= 4
        )


def test_dense_cluster_is_connected_without_all_pairs_comparison(monkeypatch):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original_unite = simhash._unite
    fingerprints = np.unique(
        np.concatenate([rng.integers(0, 2**13, 3000), rng.integers(0, 2**24, 100)])
    )
    monkeypatch.setattr(simhash, "_CANDIDATES_AT_ONCE", 5000)
    monkeypatch.setattr(
        simhash,
        "_unite",
        lambda *args: (batch_sizes.append(5000), original_unite(*args)),
    )
    row_indices = np.arange(len(fingerprints))
    roots = simhash.link_rows(
        fingerprints,
        row_indices,
        row_indices,
        simhash.Segment(shift=32, bits=32, radius=0),
        4,
    )
    assert Counter(zip(row_indices, fingerprints, roots)) == reference_clusters(
        list(zip(row_indices, fingerprints)), 4
    )
    assert sum(batch_sizes) < len(fingerprints) ** 2 / 8


@pytest.mark.parametrize("max_distance", [0, 3, 4, 12])
def test_segments_cover_all_bits_and_max_hamming_distance(max_distance):
    for size in (0, 10**6, 10**9, 10**12):
        segments = plan_segments(size, max_distance)
        assert [
            bit for s in segments for bit in range(s.shift, s.shift + s.bits)
        ] == list(range(64))
        assert sum(segment.radius + 1 for segment in segments) == max_distance + 1


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(random.Random(1), 500)
    other_text = random_text(random.Random(2), 500)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (2, other_text),
        (5, None),
        (6, ""),
        (None, "x"),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows).withColumn("row_key", lit("mine"))
    ).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        (*rows[i], "mine") for i in (1, 4, 5, 7)
    )


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_deduplication_is_consistent_with_and_without_broadcast(spark, limit):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    with configured(
        spark,
        {MAX_BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        deduplicated = drop_near_duplicates(
            make_documents_df(spark, rows).withColumns({"key": lit(7), "_salt": lit(8)})
        ).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        (*rows[i], 7, 8) for i in (0, 3, 5, 7)
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
