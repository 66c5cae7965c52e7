"""Tests for benchmark decontamination against a brute-force reference. All benchmark items are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_overlapping_corpus,
    random_text,
    positions_to_spans,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    MAX_INDEX_BYTES,
    decontaminate,
    find_contamination,
)
from tickloom.llm.words import LOWER_ALPHANUMERIC_TABLE, Words

QUESTION = "What is the tallest tower in the made-up land of Orl?"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 600])
def test_hits_match_brute_force(spark, max_index_bytes):
    rows = make_overlapping_corpus(seed=5, documents=30)
    excerpts = [
        (i, ", ".join(split(text)[3 : 3 + i]).title())
        for i, (_, text) in enumerate(rows[:19])
    ]
    items = [
        *excerpts,
        excerpts[12],
        (100, excerpts[12][1]),
        (None, "x y"),
        (101, None),
        (102, "?!"),
        (103, "one ünï"),
    ]
    windows = [
        (item_id, words[start : start + 10])
        for item_id, words in ((item_id, split(text)) for item_id, text in items)
        for start in range(max(len(words) - 9, bool(words)))
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = split(text)
        hits = [
            (n, i, len(w))
            for n, w in windows
            for i in range(len(words))
            if words[i : i + len(w)] == w
        ]
        covered = {
            position
            for _, start, length in hits
            for position in range(start, start + length)
        }
        item_ids = tuple(
            sorted({str(item_id) for item_id, _, _ in hits if item_id is not None})
        )
        expected[
            doc_id,
            text,
            len(words),
            len(covered),
            tuple(positions_to_spans(covered)),
            item_ids,
        ] += 1

    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        10,
        max_index_bytes,
    ).collect()
    assert (
        Counter(
            (*row[:4], tuple(map(tuple, row.hit_spans)), tuple(row.item_ids))
            for row in actual
        )
        == expected
    )
    assert any(len(row.item_ids) > 2 for row in actual) and not all(
        row.n_hit for row in actual
    )


def test_removes_contaminated_documents_or_spans_and_preserves_clean_rows(spark):
    long_text = random_text(random.Random(0), 200_000)
    nine_words = " ".join(split(QUESTION)[:9])
    rows = [
        (1, f"Ünï. {QUESTION.upper()} End"),
        (2, nine_words),
        (3, "land of orl"),
        (4, None),
        (5, f"{long_text} {QUESTION}"),
    ]
    docs = make_documents_df(spark, rows, 1).withColumns(
        {name: lit("mine") for name in ("n_hit", "row", "rest")}
    )
    benchmark = make_benchmark_df(spark, [(1, QUESTION)])
    passthrough = ("mine",) * 3
    clean_rows = [(*row, *passthrough) for row in rows[1:4]]
    assert sorted(decontaminate(docs, benchmark).collect()) == clean_rows
    actual = sorted(decontaminate(docs, benchmark, "spans").collect())
    assert actual == [
        (1, "Ünï. ? End", *passthrough),
        *clean_rows,
        (5, f"{long_text} ?", *passthrough),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    ).first()[2:] == (12, 0, [], [])


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_window_hashes(hashes, length):
        return np.zeros(max(len(hashes) - length + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_window_hashes)
    index = decontamination.WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": [b"a b", b"c d"]}), 10
    )
    assert list(index.hits(Words([b"a c d b"], LOWER_ALPHANUMERIC_TABLE))) == [
        (0, 1, 2, frozenset({"2"}))
    ]
