"""Preprocessing pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns. ``sf_dir`` is the data directory containing ``documents`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tickloom.llm.decontamination import decontaminate
from tickloom.llm.language_id import LanguageIdentifier
from tickloom.llm.piece_sampling import PieceTokenizer
from tickloom.llm.queries import read_corpus_table
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.plans.scratch import stage_as_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with null text, no letters, or a language score below ``MIN_LANGUAGE_SCORE``.

    The language identifier is trained on rows with a ``lang`` label and then scores every row, labelled or not.
    If no rows are labelled, only documents with null text or no letters are dropped.
    """
    identifier = LanguageIdentifier.train(docs)
    if not identifier.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identifier.identify(docs.select(struct("*").alias("row"), "text"))
    return scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id per cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Documents with nothing removed, including null and empty ones,
    pass through unchanged.
    """
    row_without_text = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_bytes(
        docs.select(row_without_text.alias("row"), "doc_id", "text"), min_bytes=50
    )
    is_unchanged = col("n_removed") == 0
    row = col("row").withField(
        "text", when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("row.n_chars")).otherwise(length("kept_text")),
        )
    return (
        deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        remove="documents",
        window=10,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into two distinct segmentations. Null or empty text yields one empty segmentation."""
    return PieceTokenizer(spark).encode(docs, samples=2)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; between two stages, the rows are Parquet under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, stage_as_parquet(docs) if stage_index else docs, sf_dir)
    return docs
