"""Tests for the quality classifier and language identifier, using synthetic languages and low-quality text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tickloom.llm.boosting import BoostingSettings, fit_forest
from tickloom.llm.ftrl import FtrlSettings, fit_temperature, fit_weights, softmax
from tickloom.llm.language_id import LanguageIdentifier
from tickloom.llm.quality import QualityClassifier
from tickloom.llm.text_statistics import STATISTICS, compute_text_statistics

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ak", "ol", "im", "ut"],
    "cc": ["да", "не", "日", "ка"],
}


class TestBoosting:
    def test_learns_feature_interaction_and_matches_naive_tree_traversal(self):
        rows = np.random.default_rng(0).normal(size=(3000, 4))
        targets = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.5)).astype(float)
        forest = fit_forest(
            rows[:2000], targets[:2000], BoostingSettings(feature_share=1.0)
        )
        probabilities = forest.probabilities(rows[2000:])
        assert ((probabilities > 0.5) == targets[2000:]).mean() > 0.98

        for row, probability in zip(rows[2000:2020], probabilities):
            margin = forest.bias
            for features, thresholds, leaves in zip(
                forest.features, forest.thresholds, forest.leaves
            ):
                node = 0
                while node < len(features):
                    node = 2 * node + (
                        2 if row[features[node]] > thresholds[node] else 1
                    )
                margin += leaves[node - len(features)]
            assert probability == pytest.approx(1 / (1 + np.exp(-margin)))

    def test_constant_features_predict_base_rate(self):
        forest = fit_forest(np.ones((100, 3)), np.repeat([1.0, 0.0], [75, 25]))
        assert forest.probabilities(np.ones((1, 3))) == pytest.approx([0.75], abs=0.001)


class TestQuality:
    def test_text_statistics_are_independent_of_other_texts_in_batch(self):
        empty_stats, actual, _ = compute_text_statistics(
            [b"", b"Go go GO 42.\n- go go\n- go go", b"go go"]
        )
        assert not empty_stats.any()
        expected = {
            "bytes": 28,
            "words": 10,
            "upper_case_share": 3 / 28,
            "stutter_share": 4 / 10,
            "top_word_share": 6 / 10,
            "repeated_word_share": 7 / 10,
            "repeated_pair_share": 4 / 9,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 1 / 3,
            "bullet_line_share": 2 / 3,
        }
        assert {
            name: actual[STATISTICS.index(name)] for name in expected
        } == pytest.approx(expected)

    def test_classifies_quality_using_full_text(self, spark):
        rng = random.Random(0)
        clean_texts = [random_text(rng, rng.randint(30, 200)) for _ in range(300)]
        texts = [
            text if doc_id % 2 else text.replace(" ", "### ")
            for doc_id, text in enumerate(clean_texts)
        ]
        noisy_tail_text = (
            f"{random_text(rng, 3000)} {random_text(rng, 100_000).replace(' ', '### ')}"
        )
        rows = [
            *enumerate([*texts, noisy_tail_text, *EDGE_CASE_TEXTS]),
            (1, texts[1]),
            (None, texts[3]),
        ]
        docs = make_documents_df(spark, rows).withColumns(
            {name: lit("mine") for name in ("target", "quality_score")}
        )
        label_rows = [
            *((doc_id, doc_id % 2) for doc_id in range(200)),
            (1, 1),
            (2, None),
            (None, 0),
            (9999, 1),
        ]
        labels = spark.createDataFrame(label_rows, "doc_id long, quality int")

        actual = (
            QualityClassifier.train(docs, labels, max_examples=150)
            .score(docs)
            .collect()
        )
        scores = {row.doc_id: row.quality_score for row in actual}
        assert len(actual) == len(rows) and all(
            0 < row.quality_score < 1 and row.target == "mine" for row in actual
        )
        assert [round(scores[doc_id]) for doc_id in range(200, 301)] == [
            doc_id % 2 for doc_id in range(200, 301)
        ]
        assert scores[301] == scores[302] and scores[None] == scores[3]

    def test_empty_training_set_scores_one_half(self, spark):
        empty_df = make_documents_df(spark, [])
        classifier = QualityClassifier.train(
            empty_df, empty_df.withColumn("quality", lit(1))
        )
        assert classifier.score(empty_df).collect() == []
        assert (
            classifier.score(make_documents_df(spark, [(1, "text")]))
            .first()
            .quality_score
            == 0.5
        )


class TestRegression:
    def test_l1_penalty_zeroes_uninformative_feature_weights(self):
        rng = np.random.default_rng(0)
        classes = rng.integers(0, 3, 600)
        examples = [
            (np.array([label, rng.integers(3, 300)]), np.array([1.0, 0.1]))
            for label in classes
        ]
        sparse, dense = (
            fit_weights(examples, classes, (300, 3), FtrlSettings(l1=l1))
            for l1 in (0.3, 0)
        )
        assert sparse[:3].argmax(axis=1).tolist() == [0, 1, 2]
        assert not sparse[3:].any() and dense[3:].any()

    def test_temperature_scaling_corrects_overconfidence(self):
        rng = np.random.default_rng(0)
        logits = rng.normal(size=(20_000, 4))
        classes = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
        assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.05)


def random_language_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    texts = [
        (random_language_text(rng, lang, 40), lang)
        for lang in ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 6
    ]
    edge_cases = [
        *((text, None) for text in EDGE_CASE_TEXTS),
        (None, "dd"),
        ("123", "dd"),
        *[texts[0]] * 200,
    ]
    rows = [(None, *row) for row in [*texts, *edge_cases]]
    return LanguageIdentifier.train(
        spark.createDataFrame(rows, LABELLED_SCHEMA).withColumn("share", lit(0)), 120
    )


class TestLanguages:
    def test_identifies_unseen_texts_despite_class_imbalance(self, spark, identifier):
        rng = random.Random(1)
        rows = [
            (1, random_language_text(rng, lang, 8).upper(), lang)
            for lang in [*SYLLABLES] * 30
        ]
        rows.append(
            (
                2,
                f"{random_language_text(rng, 'aa', 2000)} {random_language_text(rng, 'bb', 100_000)}",
                "bb",
            )
        )
        docs = spark.createDataFrame(rows, LABELLED_SCHEMA).withColumn(
            "lang_pred", lit(0)
        )
        actual = identifier.identify(docs).collect()
        assert identifier.languages == ["aa", "bb", "cc"] and len(actual) == len(rows)
        assert all(
            row.lang_pred == row.lang and 0.5 < row.lang_score <= 1 for row in actual
        )

    def test_text_without_letters_is_undetermined_and_unknown_language_scores_low(
        self, spark, identifier
    ):
        texts = [None, "", " 42 -- 🙂 ½", "ωψχφ"]
        *no_letter_rows, unknown_row = sorted(
            identifier.identify(make_documents_df(spark, enumerate(texts))).collect()
        )
        assert [(row.lang_pred, row.lang_score) for row in no_letter_rows] == [
            ("und", 0.0)
        ] * 3
        assert unknown_row.lang_pred in SYLLABLES and unknown_row.lang_score < 0.5

    @pytest.mark.parametrize(
        ("rows", "expected"),
        [([], ("und", 0.0)), ([(1, "only text", "xx")], ("xx", 1.0))],
    )
    def test_trains_on_zero_or_one_language(self, spark, rows, expected):
        identifier = LanguageIdentifier.train(
            spark.createDataFrame(rows, LABELLED_SCHEMA)
        )
        assert (
            identifier.identify(make_documents_df(spark, [(1, "word")])).first()[2:]
            == expected
        )
        assert identifier.identify(make_documents_df(spark, [])).collect() == []
