"""Tests for byte-level and word-level substring deduplication against a brute-force reference."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import trim

from tests.llm.corpora import (
    make_documents_df,
    make_overlapping_corpus,
    random_text,
    repeated_positions,
    positions_to_spans,
    words_of,
)
from tickloom.llm.rlz_dedup import ReferenceBlock, remove_repeated_words
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.plans.scratch import checkpoint_root

parametrize_dedup_operators = pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_repeated_words]
)


@pytest.mark.parametrize(
    ("window", "slab_bytes"), [(50, 8000), (9, 2**22), (131, 30_000)]
)
def test_repeated_bytes_match_brute_force(spark, monkeypatch, window, slab_bytes):
    monkeypatch.setattr("tickloom.llm.suffix_dedup._RANGE_SUFFIXES", 200_000)
    monkeypatch.setattr("tickloom.llm.slabs._SHARD_ANCHORS", 30_000)
    rows = make_overlapping_corpus(seed=window)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (
            *row,
            len(data),
            len(removed),
            tuple(positions_to_spans(removed)),
            bytes(b for i, b in enumerate(data) if i not in removed),
        )
        for row, (_, data), removed in zip(
            rows, encoded, repeated_positions(encoded, window)
        )
    )
    actual = remove_repeated_bytes(
        make_documents_df(spark, rows), window, slab_bytes
    ).collect()
    assert (
        Counter(
            (*row[:4], tuple(map(tuple, row.removed_spans)), row.kept_bytes)
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize(("window", "max_anchor_runs"), [(50, 5000), (50, 3), (4, 10)])
def test_repeated_words_match_brute_force(spark, monkeypatch, window, max_anchor_runs):
    monkeypatch.setattr("tickloom.llm.rlz_dedup._CORPUS_BYTES_PER_BLOCK", 5000)
    rows = make_overlapping_corpus(seed=max_anchor_runs)
    tokenized = [(doc_id, tuple(words_of(text))) for doc_id, text in rows]
    expected = Counter(
        (
            *row,
            len(words),
            len(removed),
            tuple(positions_to_spans(removed)),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
        for row, (_, words), removed in zip(
            rows, tokenized, repeated_positions(tokenized, window)
        )
    )
    actual = remove_repeated_words(
        make_documents_df(spark, rows), window, 8000, max_anchor_runs
    ).collect()
    assert (
        Counter(
            (*row[:4], tuple(map(tuple, row.removed_spans)), row.kept_text)
            for row in actual
        )
        == expected
    )


def test_match_requires_fifty_bytes_and_partial_utf8_character_is_dropped_from_text(
    spark,
):
    shared = "".join(map(chr, range(65, 114)))
    rows = [
        (1, f"{shared}é"),
        (2, f"[{shared}]"),
        (3, f"<{shared}è>"),
        (4, shared[:20]),
        (5, f"{shared[20:]}é"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_bytes(make_documents_df(spark, rows, 1)).collect()
    }
    assert {doc_id: row.n_removed for doc_id, row in rows_by_id.items()} == {
        1: 0,
        2: 0,
        3: 50,
        4: 0,
        5: 0,
    }
    assert (rows_by_id[3].kept_bytes, rows_by_id[3].kept_text) == (b"<\xa8>", "<>")


@parametrize_dedup_operators
def test_removes_exact_duplicates_when_corpus_has_no_other_repeats(spark, remove):
    text = random.Random(4).randbytes(600).hex(" ", 5)
    actual = (
        remove(make_documents_df(spark, [(2, text), (1, text), (3, text)]))
        .select("doc_id", "kept_text")
        .collect()
    )
    assert dict(actual) == {1: text, 2: "", 3: ""}


@parametrize_dedup_operators
def test_handles_long_and_heavily_duplicated_texts(spark, remove):
    long_text = random_text(random.Random(1), 60_000)
    frequent_text = random_text(random.Random(2), 80)
    rows = [
        (1, long_text),
        (2, f"fresh {long_text}"),
        (3, "z " * 100_000),
        (4, "z " * 70_000),
        *((doc_id, frequent_text) for doc_id in range(5, 900)),
    ]
    actual = (
        remove(make_documents_df(spark, rows), slab_bytes=100_000)
        .select("doc_id", trim("kept_text"))
        .collect()
    )
    assert {doc_id: text for doc_id, text in actual if text} == {
        1: long_text,
        2: "fresh",
        3: rows[2][1].strip(),
        5: frequent_text,
    }


@parametrize_dedup_operators
def test_preserves_extra_columns_and_replaces_conflicting_columns(spark, remove):
    text = random_text(random.Random(3), 60)
    timestamp = datetime(2025, 3, 9, 7, 30)
    schema = "doc_id int, text string, id string, `a.b` array<int>, shard timestamp, N_REMOVED string"
    result_df = remove(
        spark.createDataFrame(
            [(1, text, "x", [1], timestamp, "old"), (2, text, None, None, None, None)],
            schema,
        )
    )
    assert (
        result_df.columns[:5] == ["doc_id", "text", "id", "a.b", "shard"]
        and "N_REMOVED" not in result_df.columns
    )
    actual = sorted((*row[:5], row.kept_text) for row in result_df.collect())
    assert actual == [
        (1, text, "x", [1], timestamp, text),
        (2, text, None, None, None, ""),
    ]


@parametrize_dedup_operators
def test_empty_input_returns_no_rows_and_superseded_blocks_are_deleted(spark, remove):
    checkpoint_dir = Path(urlsplit(checkpoint_root(spark)).path)
    existing_blocks = set(checkpoint_dir.glob("blocks-*"))
    assert remove(make_documents_df(spark, [])).collect() == []
    assert len(set(checkpoint_dir.glob("blocks-*")) - existing_blocks) == 2


def test_detects_duplicate_spanning_greedy_factor_boundary():
    block = ReferenceBlock([b"x a b", b"a b c d", b"x a b c d"], np.array([1, 2, 3]))
    starts, lengths, sources = block.parse()
    in_last_doc = starts >= block.starts[2]
    assert (lengths[in_last_doc].tolist(), sources[in_last_doc].tolist()) == (
        [3, 2],
        [0, block.starts[1] + 2],
    )
    assert [bounds.tolist() for bounds in block.duplicates(4)] == [
        [block.starts[2] + 1],
        [block.ends[2]],
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("ab", min_size=1, max_size=14)),
        min_size=1,
        max_size=8,
    )
)
def test_every_factor_is_the_longest_match_in_an_earlier_document(passages):
    block = ReferenceBlock(
        [" ".join(text).encode() for _, text in passages],
        np.array([doc_id for doc_id, _ in passages]),
    )
    expected = []
    for doc_id, text in passages:
        reference = "|".join(
            other_text for other_id, other_text in passages if other_id < doc_id
        )
        while text:
            expected.append(
                max(n for n in range(len(text) + 1) if text[:n] in reference)
            )
            text = text[max(expected[-1], 1) :]
    assert block.parse().lengths.tolist() == expected
