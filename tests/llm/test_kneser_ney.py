"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_overlapping_corpus,
    random_text,
    words_of,
)
from tickloom.llm.exchange import assign_shards
from tickloom.llm.hash_arrays import HashArray
from tickloom.llm.kneser_ney import KneserNeyModel

START, END = " start", " end"


def reference_tokenize(text):
    return [*words_of(lower_ascii(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        sentences = [(START, *reference_tokenize(text)) for text in texts]
        self.tokens = Counter(token for sentence in sentences for token in sentence[1:])
        ngram_counts = Counter(
            s[i : i + n]
            for s in sentences
            for n in range(1, order + 1)
            for i in range(len(s) - n + 1)
        )
        for ngram, count in ngram_counts.items():
            if ngram != (START,) and (len(ngram) == order or ngram[0] == START):
                self.followers[ngram[:-1]][ngram[-1]] = count
            if len(ngram) > 1:
                self.followers[ngram[1:-1]][ngram[-1]] += 1
        self.discounts = [self._discounts(length) for length in range(order)]

    def _discounts(self, length):
        n = Counter(
            c
            for context, counts in self.followers.items()
            if len(context) == length
            for c in counts.values()
        )
        if all(n[c] for c in (1, 2, 3, 4)):
            estimated = [
                c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                for c in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return [0, *estimated]
        return [0, 0.5, 1, 1.5]

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.tokens) + 1)
        )
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        count_of_counts = Counter(counts.values())
        backoff_mass = sum(
            discounts[min(count, 3)] * frequency
            for count, frequency in count_of_counts.items()
        )
        return (
            counts[token]
            - discounts[min(counts[token], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()

    def log10(self, text):
        sentence = (START, *reference_tokenize(text))
        contexts = (
            sentence[max(i - self.order + 1, 0) : i] for i in range(1, len(sentence))
        )
        return sum(
            math.log10(self.probability(context, token))
            for context, token in zip(contexts, sentence[1:])
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(
        [text for _, text in make_overlapping_corpus(seed=1, documents=6)], order=3
    )
    for context in [(START,), ("ka", "lo"), ("word", "word"), ("never", "seen")]:
        assert sum(
            model.probability(context, token) for token in [*model.tokens, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_rows = make_overlapping_corpus(seed=order, documents=24)
    eval_rows = [*train_rows[::2], *make_overlapping_corpus(seed=99, documents=6)]
    reference = ReferenceModel([text for _, text in train_rows], order)
    model = KneserNeyModel.train(
        make_documents_df(spark, train_rows), order, shard_bytes=150_000
    )
    assert model.shards > 1 and (model.tokens, model.vocabulary) == (
        reference.tokens.total(),
        len(reference.tokens),
    )

    actual = model.score(make_documents_df(spark, eval_rows)).collect()
    assert Counter(row[:2] for row in actual) == Counter(eval_rows)
    for row in actual:
        counts = [reference.tokens[token] for token in reference_tokenize(row.text)]
        baseline = sum(
            math.log10((c + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            for c in counts
        )
        assert (row.n_tokens, row.n_known) == (len(counts), sum(map(bool, counts)))
        assert (row.unigram_log10, row.log10_probability) == pytest.approx(
            (baseline, reference.log10(row.text))
        )
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / row.n_tokens)
        )


def test_saved_model_reloads_and_prefers_training_word_order(spark, tmp_path):
    long_text = random_text(random.Random(0), 200_000)
    KneserNeyModel.train(make_documents_df(spark, [(1, long_text)]), path=str(tmp_path))
    docs_df = make_documents_df(
        spark, [(1, long_text), (2, " ".join(reversed(long_text.split())))]
    ).withColumn("perplexity", lit("old"))
    original, reordered = sorted(
        KneserNeyModel.load(spark, str(tmp_path)).score(docs_df).drop("text").collect()
    )
    assert original.n_known == reordered.n_known == 200_001
    assert 10 * original.perplexity < reordered.perplexity
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(docs_df, path=str(tmp_path))


def test_model_trained_on_empty_corpus_assigns_probability_one(spark):
    model = KneserNeyModel.train(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert model.score(make_documents_df(spark, [(1, "two words")])).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


@pytest.mark.parametrize("key_type", ["uint32", "uint64"])
def test_hash_array_returns_stored_values_and_zeros_for_missing_keys(
    tmp_path, key_type
):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 20_000, np.uint64)
    values = rng.integers(1, 2**40, (2, 20_000))
    values[:, 10_000:] = 0
    table = HashArray(tmp_path.as_uri(), "table", 3, 2, key_type)
    for shard in range(3):
        shard_mask = (assign_shards(hashes, 3) == shard) & (values[0] > 0)
        table.write_shard(shard, hashes[shard_mask], list(values[:, shard_mask]))
    assert (table.look_up(hashes) == values).all()
