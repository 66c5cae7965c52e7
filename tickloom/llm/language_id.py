"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts on the cluster. The weights are fitted by FTRL on a bounded
sample, and the temperature is calibrated on a held-out split of that sample.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from tickloom.llm.batches import (
    Fields,
    annotate,
    iter_chunks,
    iter_text_chunks,
    to_utf8,
)
from tickloom.llm.ftrl import (
    FtrlSettings,
    SparseVector,
    fit_temperature,
    fit_weights,
    softmax,
)
from tickloom.plans.workers import ship_library

UNDETERMINED = "und"
# Together with the number of features, this bounds the size of a model.
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_FEATURES = 2**_FEATURE_BITS
_LONGEST_NGRAM = 3
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_EXAMPLE_SCHEMA = (
    "draw long, lang string, is_excerpt boolean, features array<int>, counts array<int>"
)
_CALIBRATION_STRIDE = 5
_EXCERPT_LENGTHS = (8, 16, 32, 64, 128)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts the language of a document using only its text.

    Attributes:
        idf: The inverse document frequency of each hashed n-gram.
        weight_rows: Maps each hashed n-gram to its row in ``weights``. N-grams without weights map to all-zero row 0.
        weights: The weight matrix, with one column per language.
    """

    languages: list[str]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        max_examples: int = 4000,
        settings: FtrlSettings = FtrlSettings(),
    ) -> "LanguageIdentifier":
        """Train on rows with a non-null ``lang`` and a ``text`` containing a letter. Other columns are not read.

        Duplicate texts count towards document frequencies but are deduplicated in the training sample. If there are
        no valid rows, the model always predicts ``und``.

        Args:
            max_examples: Maximum number of training texts, split evenly across languages and sampled by hash. Each
                yields two examples: the full text, and an excerpt so that the model also learns from short inputs.

        Raises:
            ValueError: If there are more than :data:`MAX_LANGUAGES` languages.
        """
        ship_library(docs_df.sparkSession)
        is_valid = col("lang").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
        labelled_df = docs_df.filter(is_valid).select(
            col("lang").cast("string"), to_utf8("text").alias("text")
        )
        lang_counts = dict(
            labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
        idf = (
            np.log(
                (1 + sum(lang_counts.values()))
                / (1 + _document_frequencies(labelled_df))
            ).astype(np.float32)
            + 1
        )
        return _fit_identifier(
            sorted(lang_counts),
            idf,
            _sample_examples(labelled_df, lang_counts, max_examples),
            settings,
        )

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its calibrated probability ``lang_score``, using the full ``text``.

        Texts that are null or contain no letters get ``und`` with a score of 0. Ties resolve to the first language in
        sorted order. Duplicate rows are scored independently.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs_df,
            lambda texts: broadcast_model.value.predict(texts),
            "lang_pred string, lang_score double",
            "text",
        )

    def predict(self, texts: list[bytes]) -> Fields:
        """Return the predicted language and its probability for each UTF-8 text in a batch."""
        decoded = [text.decode(errors="replace") for text in texts]
        valid_rows = (
            [row for row, text in enumerate(decoded) if any(map(str.isalpha, text))]
            if self.languages
            else []
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if valid_rows:
            counter = _NgramCounter()
            logits = np.array(
                [
                    self.logits(_tf_idf(*counter.count(decoded[row]), self.idf))
                    for row in valid_rows
                ],
                float,
            )
            probabilities = softmax(logits / self.temperature)
            languages[valid_rows] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_rows] = probabilities.max(axis=1)
        return {"lang_pred": languages, "lang_score": scores}

    def logits(self, vector: SparseVector) -> np.ndarray:
        """Return the uncalibrated score of each language."""
        features, values = vector
        return values @ self.weights.take(self.weight_rows[features], axis=0)


class _NgramCounter:
    """Counts the hashed n-grams of lower-cased texts in linear time, reusing one scratch buffer across texts."""

    def __init__(self):
        self._last_seen = np.empty(_FEATURES, np.int64)

    def count(self, text: str) -> SparseVector:
        """Return the distinct feature indices of a text and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        hashes_by_order = []
        for order in range(_LONGEST_NGRAM):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[order:]
            ) * _GOLDEN_RATIO
            hashes_by_order.append(hashes)
        features = (np.concatenate(hashes_by_order) >> 32 - _FEATURE_BITS).astype(
            np.int64
        )
        self._last_seen[features] = np.arange(len(features))
        counts = np.bincount(self._last_seen[features])
        unique_indices = np.flatnonzero(counts != 0)
        return features[unique_indices], counts[unique_indices]


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    """Return an L2-normalised TF-IDF vector with sublinear term frequency scaling."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_partition_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        doc_counts = np.zeros(_FEATURES, np.int64)
        for texts in iter_text_chunks(batches):
            for text in texts:
                doc_counts[counter.count(text.decode(errors="replace"))[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_partition_frequencies, "feature long, texts long"
    )
    total_counts = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    frequencies = np.zeros(_FEATURES, np.int64)
    frequencies[total_counts["feature"].to_numpy()] = total_counts["texts"].to_numpy()
    return frequencies


def _sample_examples(
    labelled_df: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> pa.Table:
    """Return n-gram counts for up to ``max_examples`` distinct texts and one excerpt each, in deterministic order."""
    fractions = [
        (lang, max_examples / len(lang_counts) / doc_count)
        for lang, doc_count in lang_counts.items()
    ]
    fractions = broadcast(
        labelled_df.sparkSession.createDataFrame(fractions, "lang string, share double")
    )
    hashed_df = labelled_df.join(fractions, "lang").withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1)
    )
    sampled_df = (
        hashed_df.filter(col("draw") < col("share") * 2.0**63)
        .select("draw", "lang", "text")
        .distinct()
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        for chunk in iter_chunks(batches, "text"):
            examples = []
            for row in chunk.to_pylist():
                text = row.pop("text").decode(errors="replace")
                for is_excerpt, example_text in (
                    (False, text),
                    (True, _excerpt(text, row["draw"])),
                ):
                    features, counts = (
                        values.astype(np.int32)
                        for values in counter.count(example_text)
                    )
                    examples.append(
                        {
                            **row,
                            "is_excerpt": is_excerpt,
                            "features": features,
                            "counts": counts,
                        }
                    )
            yield pa.RecordBatch.from_pylist(examples)

    return (
        sampled_df.mapInArrow(extract_features, _EXAMPLE_SCHEMA)
        .orderBy("draw", "lang", "is_excerpt")
        .limit(2 * max_examples)
        .toArrow()
    )


def _excerpt(text: str, seed: int) -> str:
    rng = random.Random(seed)
    length = rng.choice(_EXCERPT_LENGTHS)
    start = rng.randint(0, max(len(text) - length, 0))
    return text[start : start + length]


def _fit_identifier(
    languages: list[str], idf: np.ndarray, sample: pa.Table, settings: FtrlSettings
) -> LanguageIdentifier:
    ngram_counts = zip(sample["features"], sample["counts"])
    vectors = [
        _tf_idf(features.values.to_numpy(), counts.values.to_numpy(), idf)
        for features, counts in ngram_counts
    ]
    labels = np.array(
        [languages.index(lang) for lang in sample["lang"].to_pylist()], np.int64
    )
    holdout_mask = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        rows = np.flatnonzero(labels == label)
        holdout_mask[rows] = (np.arange(len(rows)) // 2 + 1) % _CALIBRATION_STRIDE == 0

    observed_mask = np.zeros(_FEATURES, bool)
    for features, _ in vectors:
        observed_mask[features] = True
    feature_to_column = np.cumsum(observed_mask) - 1
    train_vectors = [
        (feature_to_column[features], values)
        for (features, values), is_holdout in zip(vectors, holdout_mask)
        if not is_holdout
    ]
    weights = fit_weights(
        train_vectors,
        labels[~holdout_mask],
        (observed_mask.sum(), len(languages)),
        settings,
    )

    nonzero_mask = weights.any(axis=1)
    weight_rows = np.zeros(_FEATURES, np.int32)
    weight_rows[np.flatnonzero(observed_mask)[nonzero_mask]] = 1 + np.arange(
        nonzero_mask.sum()
    )
    model = LanguageIdentifier(
        languages, idf, weight_rows, np.insert(weights[nonzero_mask], 0, 0, axis=0)
    )
    logits = np.array(
        [model.logits(vectors[row]) for row in np.flatnonzero(holdout_mask)], float
    )
    return replace(model, temperature=fit_temperature(logits, labels[holdout_mask]))
