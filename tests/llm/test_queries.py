"""Tests for the built-in queries on the sample tables, using SQL definitions or held-out accuracy."""

import os

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tickloom.llm import queries
from tickloom.llm.queries import read_corpus_table, sql_definition
from tickloom.sources.tables import table_path

QUERIES_WITH_SQL = [
    queries.repeated_byte_strings,
    queries.repeated_word_windows,
    queries.benchmark_contamination,
    queries.top_inner_products,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(small_dir, name)}'"
            )
        expected = pa.table(connection.sql(sql_definition(query.__name__)))
    assert_same_rows(query(spark, small_dir), expected)


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir).toPandas()
    assert len(scores) == read_corpus_table(spark, medium_dir, "documents").count()
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    assert (scores.n_known == scores.n_tokens)[~scores.held_out].all()
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_quality_classifier_predicts_held_out_labels(spark):
    # Only the largest sample has enough held-out low-quality documents to measure recall.
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = read_corpus_table(spark, large_dir, "labels")
    scores = (
        queries.quality_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scores.predicted == scores.quality).groupby(
        scores.quality
    ).mean().min() >= 0.97


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_predictions(spark, medium_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
        .toPandas()
    )
    accuracy = (predictions.lang_pred == predictions.lang).mean()
    assert accuracy >= 0.97 and predictions.score.mean() == pytest.approx(
        accuracy, abs=0.02
    )


def test_page_text_includes_title_and_excludes_scripts_and_tags(spark, small_dir):
    pages = queries.page_texts(spark, small_dir).collect()
    assert len(pages) == read_corpus_table(spark, small_dir, "pages").count()
    assert all(
        page.title in page.text and "track(" not in page.text and "<p>" not in page.text
        for page in pages
    )


def test_duplicates_share_a_cluster_and_fingerprints_are_hexadecimal(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    actual = queries.simhash_groups(spark, small_dir).join(docs_df, "doc_id").toPandas()
    assert (
        len(actual) == docs_df.count()
        and actual.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    )
    assert actual.groupby("text").component_id.nunique().max() == 1
    assert (
        actual.groupby("component_id").doc_id.transform("min") == actual.component_id
    ).all()


def test_each_document_has_two_distinct_segmentations_that_round_trip(spark, small_dir):
    actual = queries.sampled_segmentations(spark, small_dir).collect()
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in actual)
    distinct = {(row.doc_id, tuple(row.ids)) for row in actual}
    assert (
        len(distinct)
        == len(actual)
        == 2 * read_corpus_table(spark, small_dir, "documents").count()
    )
