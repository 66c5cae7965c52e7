"""Document quality classification using gradient-boosted trees over statistics of the full text."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tickloom.llm.batches import Fields, annotate, to_list_array
from tickloom.llm.boosting import BoostingSettings, Forest, fit_forest
from tickloom.llm.text_statistics import STATISTICS, compute_text_statistics


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is labelled high quality, using only its text."""

    forest: Forest

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_col: str = "quality",
        max_examples: int = 50_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "QualityClassifier":
        """Train on the ``(doc_id, text)`` rows labelled 0 or 1 in ``labels_df``.

        Rows with a null id or any other label are ignored. Multiple labels for a document are averaged into a
        single target. If there are no training examples, every score is 0.5.

        Args:
            labels_df: A DataFrame with ``doc_id`` and the column named by ``label_col``.
            max_examples: Maximum number of training documents, sampled by a hash of their id. Statistics are
                computed on the executors, and at most this many rows are collected to the driver.
        """
        valid_labels_df = labels_df.select(
            "doc_id", col(label_col).cast("double").alias("target")
        ).filter(col("target").isin(0, 1))
        targets_df = valid_labels_df.groupBy("doc_id").agg(
            avg("target").alias("target")
        )
        sort_keys = (xxhash64("doc_id"), "doc_id")
        sampled_targets_df = (
            targets_df.join(docs_df.select("doc_id").distinct(), "doc_id")
            .orderBy(*sort_keys)
            .limit(max_examples)
        )
        examples_df = docs_df.select("doc_id", "text").join(
            broadcast(sampled_targets_df), "doc_id"
        )
        examples_df = annotate(
            examples_df, _compute_statistics, "statistics array<float>", "text"
        ).drop("text")
        sample = (
            examples_df.orderBy(*sort_keys, "statistics").limit(max_examples).toArrow()
        )
        features = (
            pc.list_flatten(sample["statistics"])
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(fit_forest(features, sample["target"].to_numpy(), settings))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace ``quality_score`` (0 to 1) using each row's full ``text``. Null text is treated as empty."""
        return annotate(docs_df, self._scores, "quality_score double", "text")

    def _scores(self, texts: list[bytes]) -> Fields:
        return {
            "quality_score": self.forest.probabilities(compute_text_statistics(texts))
        }


def _compute_statistics(texts: list[bytes]) -> Fields:
    return {
        "statistics": to_list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), len(STATISTICS))
        )
    }
