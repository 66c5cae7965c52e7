"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table in ``data_dir``.

Queries that can be expressed in plain SQL have a matching ``<query name>.sql`` file (DuckDB dialect) in this package.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from tickloom.llm.bit_sliced import BitSlicedIndex
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.html_text import extract_text
from tickloom.llm.kneser_ney import KneserNeyModel
from tickloom.llm.language_id import LanguageIdentifier
from tickloom.llm.piece_sampling import PieceTokenizer
from tickloom.llm.quality import QualityClassifier
from tickloom.llm.rlz_dedup import remove_repeated_words
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.suffix_dedup import remove_repeated_bytes
from tickloom.sources.tables import table_path

GOOD_QUALITY_SCORE = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sql_definition(query_name: str) -> str:
    """Return the reference SQL for the given query."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``num_folds``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(1, 5)
    model = KneserNeyModel.train(docs_df.filter(~is_holdout), order=3)
    return model.score(docs_df).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on 75% of the labels."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, 4)
    classifier = QualityClassifier.train(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    score = col("quality_score")
    return classifier.score(docs_df).select(
        "doc_id",
        is_holdout.alias("held_out"),
        score.alias("score"),
        (score >= GOOD_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on 80% of the documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    predictions_df = LanguageIdentifier.train(docs_df.filter(~is_holdout)).identify(
        docs_df
    )
    return predictions_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document deduplication statistics after removing 50-byte substrings seen in earlier documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs_df, min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document deduplication statistics after removing 50-word windows seen in earlier documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_words(docs_df, min_words=50)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, as counts of matched words and items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and the visible text of every web page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash over 4-word shingles, linking pairs within Hamming distance 4."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 5 inner-product matches of each vector whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return BitSlicedIndex.build(embeddings_df, scale=256).search(
        embeddings_df.filter(col("vec_id") % 50 == 0), k=5
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as two distinct sampled segmentations, and check that they decode to the original text."""
    return PieceTokenizer(spark).encode(
        read_corpus_table(spark, data_dir, "documents"), samples=2
    )
