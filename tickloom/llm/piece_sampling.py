"""SentencePiece encoding and decoding, with segmentations sampled without replacement.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` samples them without
replacement (Kool, van Hoof and Welling, ICML 2019). A* search finds the top ``k`` without enumerating the rest
(Maddison, Tarlow and Minka, NIPS 2014): a priority queue holds sets of segmentations, each keyed by its maximum
perturbed score, which can be sampled from the set's exact probability. The ``k+1``-th score is the threshold used to
compute each sample's inclusion probability.
"""

import heapq
import math
import os
import random
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, posexplode, size, xxhash64

from tickloom.llm.batches import Fields, annotate, to_list_array
from tickloom.llm.hashing import extend
from tickloom.llm.piece_lattice import Lattice, Vocabulary, vocabulary_of
from tickloom.plans.workers import ship_library

DEFAULT_MODEL = "piece_bpe_32k.model"

# A term this far below another in natural log space is lost to floating-point rounding when they are summed.
_NEGLIGIBLE_LOG_THRESHOLD = 50
_OUTPUT_SCHEMA = "segmentations array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>, round_trips boolean"


class PieceTokenizer:
    """Encodes and decodes text using a broadcast SentencePiece model.

    Args:
        model_path: Path to a model file on the driver. Defaults to :data:`DEFAULT_MODEL` in the directory given by
            the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        ship_library(spark)
        with open(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            self._model = spark.sparkContext.broadcast(file.read())

    def sample(
        self,
        docs_df: DataFrame,
        samples: int = 2,
        alpha: float = 0.5,
        seed: int = 0,
        key_col: str = "doc_id",
    ) -> DataFrame:
        """Sample distinct segmentations of each full ``text``, returning all if there are fewer than ``samples``.

        Sampling is deterministic given the text, the ``key_col`` value and ``seed``, so results are stable across
        partitioning and retries, and identical for duplicate rows. Null keys are valid. A null text is treated as
        empty and yields one segmentation with no pieces.

        Args:
            alpha: Smoothing exponent applied to piece probabilities. Lower values give more varied segmentations.

        Returns:
            ``docs_df`` with two columns added or replaced. ``segmentations`` holds, in sampling order, the piece
            ``ids``, their ``log_probability`` among all segmentations of the text, and ``log_inclusion``. Weighting
            each sample by probability / inclusion probability gives unbiased estimates. ``round_trips`` is true if all
            samples decode to the original text, which holds unless normalisation alters it or a character is unknown.
        """
        if samples < 1 or alpha < 0:
            raise ValueError(
                "samples must be at least 1, and alpha must not be negative"
            )
        broadcast_model = self._model

        def sample_batch(texts: list[bytes], seeds: list[int]) -> Fields:
            return sample_segmentations(
                vocabulary_of(broadcast_model.value), texts, seeds, samples, alpha
            )

        return annotate(
            docs_df,
            sample_batch,
            _OUTPUT_SCHEMA,
            "text",
            xxhash64(lit(seed), col(key_col).cast("string")),
        )

    def encode(
        self, docs_df: DataFrame, samples: int = 2, alpha: float = 0.5, seed: int = 0
    ) -> DataFrame:
        """Explode the output of :meth:`sample` into a training table with one row per document and segmentation."""
        sampled_df = self.sample(docs_df.select("doc_id", "text"), samples, alpha, seed)
        exploded_df = sampled_df.select(
            "doc_id",
            "round_trips",
            posexplode("segmentations").alias("position", "drawn"),
        )
        return exploded_df.select(
            "doc_id",
            (col("position") + 1).alias("sample"),
            size("drawn.ids").cast("long").alias("n_tokens"),
            "drawn.*",
            "round_trips",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode arrays of piece ids to text. Null arrays stay null; null or out-of-range ids decode as unknown."""
        broadcast_model = self._model

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return vocabulary_of(broadcast_model.value).decode(id_lists)

        return decode_ids(ids).cast("string")


def sample_segmentations(
    vocabulary: Vocabulary,
    texts: list[bytes],
    seeds: list[int],
    samples: int,
    alpha: float,
) -> Fields:
    """Compute the :meth:`PieceTokenizer.sample` columns for a batch of UTF-8 texts with one signed 64-bit seed each."""
    lattice, seeds = Lattice(vocabulary, texts, alpha), np.array(seeds, np.int64).view(
        np.uint64
    )
    draws = [
        lattice.draw(extend(seeds, np.full(len(seeds), sample_index)))
        for sample_index in range(samples)
    ]
    samples_by_text = [
        _PerturbedAStarSearch(lattice, draws, row, seed).run()
        for row, seed in enumerate(seeds.tolist())
    ]

    paths, log_probs, log_inclusions = zip(
        *(sample for text_samples in samples_by_text for sample in text_samples)
    )
    ids = to_list_array(
        lattice.pieces[np.concatenate(paths)], [len(path) for path in paths]
    )
    columns = {
        "ids": ids,
        "log_probability": pa.array(log_probs),
        "log_inclusion": pa.array(log_inclusions),
    }
    decoded = iter(vocabulary.decode(ids).to_pylist())
    return {
        "segmentations": to_list_array(
            pa.record_batch(columns).to_struct_array(),
            [len(text_samples) for text_samples in samples_by_text],
        ),
        "round_trips": [
            {next(decoded) for _ in text_samples} == {text}
            for text_samples, text in zip(samples_by_text, texts)
        ],
    }


class _PrefixNode(NamedTuple):
    """Search node for all segmentations that start with the edges in ``prefix``."""

    prefix: np.ndarray


class _DeviationNode(NamedTuple):
    """Search node for all segmentations deviating from ``path`` in a range of steps, with the log mass per step."""

    path: np.ndarray
    first_step: int
    log_masses: np.ndarray


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text.

    A node's highest-scoring child inherits the node's score and is sampled in proportion to its probability, so the
    search would descend directly along a random path. These paths are presampled for the whole batch, one per sample.
    All deviations from a path share a single priority queue entry, which is expanded lazily when popped.
    """

    def __init__(
        self,
        lattice: Lattice,
        draws: list[tuple[np.ndarray, np.ndarray]],
        row: int,
        seed: int,
    ):
        self._lattice, self._draws = lattice, draws
        self._first_unit, self._last_unit = lattice.unit_offsets[row : row + 2]
        self._random = random.Random(seed)
        self._arrivals = count()
        self._agenda: list[tuple[float, int, _PrefixNode | _DeviationNode]] = []

    def run(self) -> list[tuple[np.ndarray, float, float]]:
        """Return the edges, log probability and log inclusion probability of each sample."""
        self._push(self._gumbel(0.0), _PrefixNode(np.empty(0, np.int64)))
        results = []
        while self._agenda and len(results) < len(self._draws):
            neg_score, _, entry = heapq.heappop(self._agenda)
            if isinstance(entry, _DeviationNode):
                self._expand(-neg_score, entry)
                continue
            path, step = self._complete(entry.prefix, *self._draws[len(results)]), len(
                entry.prefix
            )
            log_probs = self._lattice.log_chances[path]
            results.append((path, float(log_probs.sum())))
            log_masses = (
                log_probs.cumsum()
                - log_probs
                + self._lattice.log_leaving(path, log_probs)
            )
            self._push_detours(
                -neg_score, _DeviationNode(path, step, log_masses[step:])
            )
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (path, log_prob, _log_inclusion_probability(log_prob - threshold))
            for path, log_prob in results
        ]

    def _complete(
        self, prefix: np.ndarray, presampled_edges: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Complete a prefix by sampling to the end of its unit, then following an unused presampled path."""
        lattice, unit_suffix = self._lattice, []
        node = lattice.targets[prefix[-1]] if len(prefix) else 0
        next_unit = (
            self._first_unit
            + np.count_nonzero(lattice.targets[prefix] == 0)
            + (node != 0)
        )
        while node:
            start, end = lattice.first_edges[node : node + 2]
            unit_suffix += self._random.choices(
                range(start, end), np.exp(lattice.log_chances[start:end]).tolist()
            )
            node = lattice.targets[unit_suffix[-1]]
        return np.concatenate(
            [
                prefix,
                np.array(unit_suffix, np.int64),
                presampled_edges[offsets[next_unit] : offsets[self._last_unit]],
            ]
        )

    def _expand(self, score: float, deviations: _DeviationNode) -> None:
        """Sample the branch that inherits ``score``, and enqueue its siblings and the other steps with lower scores."""
        path, first_step, log_masses = deviations
        candidates = np.flatnonzero(
            log_masses > log_masses.max() - _NEGLIGIBLE_LOG_THRESHOLD
        )
        (offset,) = self._random.choices(
            candidates.tolist(),
            np.exp(log_masses[candidates] - log_masses.max()).tolist(),
        )
        step = first_step + offset
        log_probs = self._lattice.log_chances
        self._push_detours(score, _DeviationNode(path, first_step, log_masses[:offset]))
        self._push_detours(
            score, _DeviationNode(path, step + 1, log_masses[offset + 1 :])
        )

        prefix_log_prob = log_probs[path[:step]].sum()
        edges = self._lattice.siblings(path[step])
        best_edge = max(edges, key=lambda edge: self._gumbel(log_probs[edge]))
        for edge in edges:
            child_score = (
                score
                if edge == best_edge
                else self._gumbel(prefix_log_prob + log_probs[edge], below=score)
            )
            self._push(child_score, _PrefixNode(np.concatenate([path[:step], [edge]])))

    def _push_detours(self, below: float, deviations: _DeviationNode) -> None:
        if (max_log_mass := deviations.log_masses.max(initial=-math.inf)) > -math.inf:
            shifted_log_masses = (
                deviations.log_masses[
                    deviations.log_masses > max_log_mass - _NEGLIGIBLE_LOG_THRESHOLD
                ]
                - max_log_mass
            )
            self._push(
                self._gumbel(
                    max_log_mass + math.log(np.exp(shifted_log_masses).sum()), below
                ),
                deviations,
            )

    def _gumbel(self, location: float, below: float = math.inf) -> float:
        """Sample from a truncated Gumbel distribution with upper bound ``below``."""
        untruncated = location - math.log(self._random.expovariate(1) or math.ulp(0))
        return min(untruncated, below) - math.log1p(math.exp(-abs(untruncated - below)))

    def _push(self, score: float, entry: _PrefixNode | _DeviationNode) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrivals), entry))


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel variate with location ``margin`` above a threshold exceeds it."""
    return (
        margin
        if margin < -_NEGLIGIBLE_LOG_THRESHOLD
        else math.log(-math.expm1(-math.exp(min(margin, _NEGLIGIBLE_LOG_THRESHOLD))))
    )
