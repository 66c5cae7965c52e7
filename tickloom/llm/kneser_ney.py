"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) with distributed training.

Nothing is pruned or sampled. The first pass counts words and assigns their ids. The second counts the highest-order
n-grams, and each lower order is derived from the one above: suffixes give continuation counts, and prefixes give
context totals. Every shuffle is pre-aggregated and keyed by the full n-gram, so frequent words and contexts cause no
data skew. Each order is stored as a :class:`~tickloom.llm.hash_arrays.HashArray`, and scoring requires no shuffle.

Text is tokenized by splitting on ASCII whitespace, lowercasing A to Z, and appending one end token.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import Groups, lengths_to_segment_ids, stable_argsort
from tickloom.llm.batches import Fields, annotate, iter_text_chunks, to_utf8
from tickloom.llm.exchange import (
    SHUFFLE_CLEANUP_CONF,
    PACKET_SCHEMA,
    encode_packets,
    map_shards,
    decode_packets,
    shard_count,
    assign_shards,
)
from tickloom.llm.hash_arrays import HashArray, distribute_folder
from tickloom.llm.hashing import extend
from tickloom.llm.words import LOWER_WHITESPACE_TABLE, Words
from tickloom.plans.scratch import scratch_path
from tickloom.plans.workers import ship_library
from tickloom.session import configured
from tickloom.sources.folders import Folder

_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_log10 double, log10_probability double, perplexity double"
_MANIFEST = "model.json"
_CHUNK_BYTES = 6 * 2**20
# The hash and ids reserved for special tokens.
_END_HASH = 0
_UNKNOWN, _START = 0, 1
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A handle to a stored model, small enough to be serialized with every task.

    Attributes:
        tokens, vocabulary: The total and distinct numbers of training tokens.
        discounts: For each order, the discounts for counts of 1, 2 and 3+.
        root: Empty-context statistics: the sum of all unigram counts, and the number of counts of 1, 2 and 3+.
    """

    folder: str
    order: int
    shards: int
    tokens: int = 0
    vocabulary: int = 0
    discounts: Sequence[Sequence[float]] = ()
    root: Sequence[int] = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        path: str | None = None,
        shard_bytes: int = 10 * 2**20,
    ) -> "KneserNeyModel":
        """Train a model on the ``text`` of every row.

        Null text is treated as empty and still contributes an end token. Rows are not deduplicated. If the input is
        empty, the model contains only the unknown token and assigns probability 1 to every text.

        Args:
            path: A new folder accessible to all executors. Defaults to one under ``spark.checkpoint.dir``.
            shard_bytes: Target bytes of input text per n-gram shard (one task and one file).
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        ship_library(spark)
        model_folder = Folder(spark, path or scratch_path(spark, "language-model"))
        if (model_folder / _MANIFEST).exists():
            raise FileExistsError(f"{model_folder.path} already holds a model")
        texts = docs.select(to_utf8("text").alias("text"))
        total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
        model = cls(
            (model_folder / uuid.uuid4().hex).uri(),
            order,
            shard_count(spark, total_bytes, shard_bytes),
        )
        with configured(spark, SHUFFLE_CLEANUP_CONF):
            model = _count_ngrams(_count_words(model, texts), texts)
        model_folder.write_note(_MANIFEST, json.dumps(asdict(model)))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNeyModel":
        """Load a model that :meth:`train` saved under ``path``."""
        model = cls(**json.loads(Folder(spark, path).read_note(_MANIFEST)))
        for table in (model.words(), model.ngrams(1)):
            distribute_folder(spark, table.folder)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row, including duplicates. Null text is treated as empty.

        Returns:
            ``docs`` with these columns added or replaced: ``n_tokens``, ``n_known`` (in-vocabulary tokens),
            ``unigram_log10`` (a unigram baseline with additive smoothing of 0.5), ``log10_probability`` and
            ``perplexity``.
        """
        return annotate(
            docs,
            partial(_score_texts, self),
            _SCORE_SCHEMA,
            "text",
            chunk_bytes=_CHUNK_BYTES // 2,
        )

    def words(self) -> HashArray:
        """Return the vocabulary table, which holds the id and count of each token."""
        return HashArray(
            f"{self.folder}-words", "words", self.shards // 4 + 1, 2, "uint64"
        )

    def ngrams(self, length: int) -> HashArray:
        """Return the count table for n-grams of ``length``.

        Below the highest order, each entry also holds context statistics: the total count of the tokens that
        follow the n-gram, and how many of them have a count of 1, 2 and 3+.
        """
        return HashArray(
            f"{self.folder}-ngrams",
            f"order-{length}",
            self.shards,
            1 if length == self.order else 5,
        )


def _token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the number of tokens in each text."""
    words = Words(texts, LOWER_WHITESPACE_TABLE)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def _pad_with_start_tokens(
    ids: np.ndarray, token_counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the padded ids and the original tokens' positions."""
    positions = np.arange(len(ids)) + (lengths_to_segment_ids(token_counts) + 1) * (
        order - 1
    )
    padded = np.full(len(ids) + len(token_counts) * (order - 1), _START)
    padded[positions] = ids
    return padded, positions


def _count_words(model: KneserNeyModel, texts: DataFrame) -> KneserNeyModel:
    table = model.words()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, counts = np.unique(_token_hashes(chunk)[0], return_counts=True)
            yield from encode_packets(
                assign_shards(hashes, table.shards), hashes, counts
            ).to_batches()

    def write_shard(shard: int, received: pa.Table) -> pa.Table:
        hashes, counts = decode_packets(received, 2)
        groups = Groups(hashes)
        hashes = groups.keys[0].view(np.uint64)
        counts = groups.reduce(np.add, counts)
        # Assign small ids to frequent words so the n-gram packets compress well.
        by_frequency = stable_argsort(-counts)
        ids = _START + 1 + shard + table.shards * np.arange(len(counts))
        table.write_shard(shard, hashes[by_frequency], [ids, counts[by_frequency]])
        return pa.table({"tokens": [int(counts.sum())], "vocabulary": [len(counts)]})

    Folder(texts.sparkSession, table.folder).create()
    stats = map_shards(
        texts.mapInArrow(count_partition, PACKET_SCHEMA),
        table.shards,
        write_shard,
        "tokens long, vocabulary long",
    )
    ((token_count, vocabulary_size),) = stats.groupBy().sum().collect()
    distribute_folder(texts.sparkSession, table.folder)
    return replace(model, tokens=token_count, vocabulary=vocabulary_size)


def _count_ngrams(model: KneserNeyModel, texts: DataFrame) -> KneserNeyModel:
    spark = texts.sparkSession
    folder = model.ngrams(1).folder

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            hashes, token_counts = _token_hashes(chunk)
            ids, positions = _pad_with_start_tokens(
                model.words().look_up(hashes)[0], token_counts, model.order
            )
            groups = Groups(
                *(ids[positions - lag] for lag in reversed(range(model.order)))
            )
            yield from _ngram_packets(model, groups.keys, [groups.sizes()]).to_batches()

    Folder(spark, folder).create()
    packets = texts.mapInArrow(count_partition, PACKET_SCHEMA)
    for length in range(model.order, 0, -1):
        packets = map_shards(
            packets, model.shards, partial(_store_order, model, length), PACKET_SCHEMA
        )
    packets.write.format("noop").mode("append").save()
    distribute_folder(spark, folder)

    spectra = _count_spectra(spark, model)
    total, n1, n2, n3, n4, n5_plus = spectra[0]
    root = [total, n1, n2, n3 + n4 + n5_plus]
    return replace(
        model, discounts=[_discounts(spectrum[1:5]) for spectrum in spectra], root=root
    )


def _ngram_packets(
    model: KneserNeyModel, ngrams: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> pa.Table:
    return encode_packets(
        assign_shards(reduce(extend, ngrams, 0), model.shards), *ngrams, *values
    )


def _store_order(
    model: KneserNeyModel, length: int, shard: int, received: pa.Table
) -> pa.Table:
    """Aggregate and write one shard of the n-grams of ``length``. Return partial counts for the next lower order."""
    table = model.ngrams(length)
    columns = decode_packets(received, length + table.width)
    groups = Groups(*columns[:length])
    for i, column in enumerate(columns):
        columns[i] = groups.keys[i] if i < length else groups.reduce(np.add, column)
    ngrams = columns[:length]
    values = columns[length:]
    # An n-gram with two start tokens is not stored; it only propagates a shorter n-gram's raw count to that order.
    is_stored = ngrams[1] != _START if length > 1 else np.ones(len(groups), bool)
    table.write_shard(
        shard,
        reduce(extend, ngrams, 0)[is_stored],
        [column[is_stored] for column in values],
    )
    if length == 1:
        return encode_packets(groups.starts[:0], groups.starts[:0])
    continuations = _continuation_packets(
        model, ngrams[1:], np.where(is_stored, values[0] > 0, values[0])
    )
    return pa.concat_tables(
        [
            continuations,
            _context_packets(
                model, [ids[is_stored] for ids in ngrams[:-1]], values[0][is_stored]
            ),
        ]
    )


def _continuation_packets(
    model: KneserNeyModel, suffixes: Sequence[np.ndarray], counts: np.ndarray
) -> pa.Table:
    groups = Groups(*suffixes)
    zero_context_stats = [np.zeros(len(groups), np.int64)] * 4
    return _ngram_packets(
        model, groups.keys, [groups.reduce(np.add, counts), *zero_context_stats]
    )


def _context_packets(
    model: KneserNeyModel, prefixes: Sequence[np.ndarray], counts: np.ndarray
) -> pa.Table:
    groups = Groups(*prefixes)
    context_stats = [
        groups.reduce(np.add, column)
        for column in (counts, counts == 1, counts == 2, counts > 2)
    ]
    return _ngram_packets(
        model, groups.keys, [np.zeros(len(groups), np.int64), *context_stats]
    )


def _count_spectra(spark: SparkSession, model: KneserNeyModel) -> list[list[int]]:
    """Return each order's total count, followed by its counts of counts for 1, 2, 3, 4 and 5+."""
    column_names = ["length", "total", "once", "twice", "thrice", "four_times", "more"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                for length in range(1, model.order + 1):
                    counts = model.ngrams(length).first_column(shard)
                    row = [
                        length,
                        counts.sum(),
                        *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                    ]
                    yield pa.record_batch([[int(value)] for value in row], column_names)

    spectra = spark.range(model.shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} long" for name in column_names)
    )
    return [
        list(row[1:])
        for row in sorted(spectra.groupBy("length").sum(*column_names[1:]).collect())
    ]


def _discounts(spectrum: Sequence[int]) -> Sequence[float]:
    """Estimate one order's discounts from its frequency spectrum: the number of n-grams with each count from 1 to 4."""
    if not all(spectrum):
        return _FALLBACK_DISCOUNTS
    scale = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
    discounts = [
        count - (count + 1) * scale * spectrum[count] / spectrum[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _score_texts(model: KneserNeyModel, texts: list[bytes]) -> Fields:
    hashes, token_counts = _token_hashes(texts)
    ids, frequencies = model.words().look_up(hashes)
    sum_per_text = partial(np.bincount, lengths_to_segment_ids(token_counts))
    log10_probs = sum_per_text(
        np.log10(
            _probabilities(
                model, *_pad_with_start_tokens(ids, token_counts, model.order)
            )
        )
    )
    return {
        "n_tokens": token_counts,
        "n_known": sum_per_text(ids != _UNKNOWN).astype(np.int64),
        "unigram_log10": sum_per_text(
            np.log10(
                (frequencies + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
            )
        ),
        "log10_probability": log10_probs,
        "perplexity": 10 ** (-log10_probs / token_counts),
    }


def _probabilities(
    model: KneserNeyModel, ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute token probabilities, interpolating from uniform up to the longest context seen in training."""
    probabilities = np.full(len(ids), 1 / (model.vocabulary + 1))
    hashes = np.zeros(len(ids), np.uint64)
    context_totals = np.full(len(ids), model.root[0])
    backoff_mass = np.dot(model.discounts[0], model.root[1:])
    for length, discounts in enumerate(model.discounts, 1):
        hashes = extend(np.roll(hashes, 1), ids)
        counts, *context_stats = model.ngrams(length).look_up(hashes)
        discounted = counts - np.array([0, *discounts])[np.minimum(counts, 3)]
        np.divide(
            discounted + backoff_mass * probabilities,
            context_totals,
            out=probabilities,
            where=context_totals > 0,
        )
        if context_stats:
            context_totals = np.roll(context_stats[0], 1)
            backoff_mass = np.roll(
                sum(map(np.multiply, model.discounts[length], context_stats[1:])), 1
            )
    return probabilities[positions]
