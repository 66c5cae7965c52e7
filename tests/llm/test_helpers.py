"""Tests for the array, hash, word and packet helpers against pure-Python references."""

import random
import re
import threading

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    positions_to_spans,
    words_of,
)
from tickloom.llm.arrays import Groups, merge_spans, stable_argsort
from tickloom.llm.batches import annotate, iter_chunks
from tickloom.llm.exchange import pack, encode_packets, decode_packets, unpack
from tickloom.llm.hashing import window_hashes, xxh64
from tickloom.llm.memory import released_when_idle
from tickloom.llm.words import WHITESPACE_TABLE, LOWER_ALPHANUMERIC_TABLE, Words

fast_settings = settings(deadline=None, database=None, max_examples=60)
longs = st.one_of(st.integers(-3, 3), st.integers(-(2**63), 2**63 - 1))


@fast_settings
@given(st.lists(st.tuples(longs, longs, longs)))
def test_stable_sort_and_dense_rank_match_reference(rows):
    keys = np.array(rows, np.int64).reshape(-1, 3).T
    assert stable_argsort(*keys).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    assert Groups(*keys).labels().tolist() == [
        sorted(set(rows)).index(row) for row in rows
    ]


@fast_settings
@given(st.lists(longs), st.sampled_from([np.int64, np.uint64]))
def test_single_key_grouping_uses_all_64_bits(values, dtype):
    key = np.array(values, np.int64).view(dtype)
    groups, values = Groups(key), key.tolist()
    assert groups.order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert groups.keys[0].tolist() == sorted(set(values))
    assert groups.keys[0][groups.labels()].tolist() == values


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(1, 9))))
def test_merged_spans_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = (
        position for start, length in spans for position in range(start, start + length)
    )
    assert list(zip(*merge_spans(starts, starts + lengths))) == positions_to_spans(
        covered
    )


@fast_settings
@given(st.lists(longs))
def test_pack_unpack_round_trip(values):
    columns = [values, sorted(values), [7] * 3, []]
    assert [
        actual.tolist()
        for actual in unpack(pack([np.array(column, np.int64) for column in columns]))
    ] == columns


def test_large_and_small_packets_partition_all_records_by_shard():
    rng = np.random.default_rng(0)
    shards = rng.geometric(0.3, 5000)
    values = rng.integers(-(2**63), 2**63, 5000)
    packets = encode_packets(shards, values, shards)
    assert sorted(packets["shard"].to_pylist()) == sorted(set(shards))
    expected = [
        (value, shard)
        for shard in packets["shard"].to_pylist()
        for value in values[shards == shard]
    ]
    assert list(zip(*decode_packets(packets, 2))) == expected


def test_xxh64_matches_xxhash_across_input_lengths():
    data = random.Random(0).randbytes(400)
    lengths = np.arange(200)
    expected = [xxhash.xxh64_intdigest(data[400 - length :], 42) for length in lengths]
    assert xxh64(data, 400 - lengths, lengths).tolist() == expected


@pytest.mark.parametrize(
    ("translation", "split"),
    [
        (WHITESPACE_TABLE, words_of),
        (
            LOWER_ALPHANUMERIC_TABLE,
            lambda text: re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)
            ),
        ),
    ],
)
def test_words_are_tokenized_and_hashed_by_content(translation, split):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "É".join(map(chr, range(200))),
        "a a\0 A abcdefgh abcdefgH abcdefgh",
    ]
    words = Words([text.encode() for text in texts], translation)
    expected = [split(text) for text in texts]
    tokens = [word.decode() for word in words.phrases(np.arange(len(words)), 1)]
    assert (words.counts.tolist(), tokens) == (
        list(map(len, expected)),
        sum(expected, []),
    )
    bigrams = words.phrases(np.arange(len(words) - 1), 2)
    hashes = window_hashes(words.hashes(), 2).tolist()
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


def test_chunks_are_size_bounded_and_never_split_a_text():
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["a" * 300] * 3, ["b" * 300, "c" * 5000, None])
    ]
    assert [len(chunk) for chunk in iter_chunks(batches, "text", 1000)] == [2, 2, 1, 1]


def test_filter_on_computed_column_evaluates_udf_once(spark):
    docs = make_documents_df(spark, [(1, "é"), (2, None)]).withColumn(
        "computed", lit("mine")
    )
    actual = annotate(
        docs, lambda texts: {"size": [len(text) for text in texts]}, "size long", "text"
    ).filter("size > 0")
    assert [tuple(row) for row in actual.collect()] == [(1, "é", "mine", 2)]
    assert (
        actual._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
        == 1
    )


def test_memory_is_released_only_after_last_context_exits(monkeypatch):
    released = threading.Event()
    monkeypatch.setattr("tickloom.llm.memory._release", released.set)
    with released_when_idle():
        pass
    with released_when_idle():
        assert not released.wait(1)
    assert released.wait(10)
