"""Tests for segmentation sampling against exhaustive enumeration, and for decoding against SentencePiece."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tickloom.llm.piece_lattice import vocabulary_of
from tickloom.llm.piece_sampling import (
    DEFAULT_MODEL,
    PieceTokenizer,
    sample_segmentations,
)

ALPHA = 0.2


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def segmentation_probabilities(model, processor, text):
    """Enumerate all segmentations of ``text`` and return the probability of each."""

    def enumerate_segmentations(suffix):
        splits = (
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece_id, *tail_ids)
                for piece_id, tail in splits
                if piece_id != processor.unk_id()
                for tail_ids in enumerate_segmentations(tail)
            ]
            if suffix
            else [()]
        )

    log_probs = vocabulary_of(model).log_probabilities
    weights = {
        ids: math.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in enumerate_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw(model, text, num_seeds, num_samples, alpha=ALPHA):
    sampled = sample_segmentations(
        vocabulary_of(model),
        [text.encode()] * num_seeds,
        list(range(num_seeds)),
        num_samples,
        alpha,
    )
    return sampled["segmentations"].to_pylist()


def test_samples_without_replacement_with_unbiased_inclusion_weights(model, library):
    probs = segmentation_probabilities(model, library, "to be")
    draws = draw(model, "to be", 6000, 3)
    second_draw_probs = {
        ids: sum(q * p / (1 - q) for other, q in probs.items() if other != ids)
        for ids, p in probs.items()
    }
    for rank, expected in enumerate([probs, second_draw_probs]):
        counts = Counter(tuple(samples[rank]["ids"]) for samples in draws)
        assert {ids: counts[ids] / len(draws) for ids in probs} == pytest.approx(
            expected, abs=0.02
        )

    estimates = Counter()
    for sample in (sample for samples in draws for sample in samples):
        estimates[tuple(sample["ids"])] += math.exp(
            sample["log_probability"] - sample["log_inclusion"]
        ) / len(draws)
    assert {ids: estimates[ids] for ids in probs} == pytest.approx(probs, abs=0.012)
    assert all(
        len({tuple(sample["ids"]) for sample in samples}) == 3 for samples in draws
    )


def test_short_text_returns_all_segmentations_with_inclusion_probability_one(
    model, library
):
    probs, (samples,) = segmentation_probabilities(model, library, "a cat."), draw(
        model, "a cat.", 1, 100
    )
    assert len(samples) == len(probs) < 100 and {
        sample["log_inclusion"] for sample in samples
    } == {0}
    assert {
        tuple(s["ids"]): math.exp(s["log_probability"]) for s in samples
    } == pytest.approx(probs)


@pytest.mark.parametrize("alpha", [0, 50])
def test_samples_are_distinct_for_uniform_and_peaked_distributions(model, alpha):
    for samples in draw(model, "the", 20, 5, alpha):
        assert len({tuple(sample["ids"]) for sample in samples}) == 5
        assert all(-math.inf < sample["log_inclusion"] <= 0 for sample in samples)


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "a ▁ mark",
        "<s> <0x41>",
        "𓀀 rare",
        random_text(random.Random(0), 150_000),
    ]
    tokenizer = PieceTokenizer(spark)
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn("ids", lit("mine"))
    actual = (
        tokenizer.encode(docs_df, samples=3)
        .withColumn("decoded", tokenizer.decode("ids"))
        .collect()
    )
    assert all(
        row.round_trips
        and row.decoded == library.decode(row.ids) == (texts[row.doc_id] or "")
        for row in actual
    )
    counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in actual}
    )
    assert [counts[doc_id] for doc_id in range(len(texts))] == [1, 1, 2] + [3] * (
        len(texts) - 3
    )


def test_samples_depend_on_key_and_seed_but_not_on_batching(spark):
    text = random_text(random.Random(1), 200)
    rows = [(1, text), (1, text), (2, text), (None, text)]
    tokenizer = PieceTokenizer(spark)

    def count_samples(docs_df, seed=0):
        return Counter(
            str(row.segmentations)
            for row in tokenizer.sample(docs_df, seed=seed).collect()
            if row.text == text
        )

    baseline = count_samples(make_documents_df(spark, rows, 4))
    assert sorted(baseline.values()) == [1, 1, 2]
    assert (
        count_samples(
            make_documents_df(spark, [(9, "another text first"), *reversed(rows)], 1)
        )
        == baseline
    )
    assert not count_samples(make_documents_df(spark, rows), seed=1) & baseline


def test_handles_empty_input_and_special_or_invalid_token_ids(spark):
    tokenizer = PieceTokenizer(spark)
    assert tokenizer.encode(make_documents_df(spark, [])).collect() == []
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([28706, -5, None, 10**6],)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()] == [
        None,
        "",
        "",
        "e ⁇  ⁇  ⁇ ",
    ]
