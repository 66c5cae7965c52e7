"""Tests for the corpus pipeline on a synthetic corpus with one test case per stage."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import random_text
from tickloom.llm.piece_sampling import PieceTokenizer
from tickloom.plans.scratch import stage_as_parquet
from tickloom.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    first, second, third, fourth, question = (
        random_text(rng, num_words) for num_words in (900, 300, 300, 40_000, 12)
    )
    partial_duplicate = f"{second}|{first[:400]}|end"
    return [
        first,
        None,
        "",
        "12 34",
        first,
        f"{first} more",
        partial_duplicate,
        f"{third} {question}",
        fourth,
        first[500:900],
    ]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        (doc_id, text, None if doc_id == 8 else "xx", None, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame([*rows, rows[0]], DOCUMENT_SCHEMA)
    extra_columns = {
        name: lit("mine")
        for name in ("row", "lang_score", "fingerprint", "n_removed", "n_hit")
    }
    docs_df.withColumns(extra_columns).coalesce(2).write.parquet(
        table_path(corpus_dir, "documents")
    )
    question = " ".join(texts[7].split()[-12:])
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        table_path(corpus_dir, "benchmark")
    )
    return corpus_dir


def test_each_stage_filters_expected_rows_and_preserves_schema(spark, texts, data_dir):
    docs_df = source_df = spark.read.parquet(table_path(data_dir, "documents"))
    expected_ids_by_stage = [
        [0, 0, 4, 5, 6, 7, 8, 9],
        [0, 6, 7, 8, 9],
        [0, 6, 7, 8],
        [0, 6, 8],
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = stage_as_parquet(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == source_df.dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == expected
        )
    deduplicated_text = texts[6].replace(texts[0][:400], "")
    expected = [(0, texts[0], "xx"), (6, deduplicated_text, "xx"), (8, texts[8], None)]
    assert sorted(docs_df.collect()) == [
        (*row, None, len(row[1]), *["mine"] * 5) for row in expected
    ]


def test_pipeline_output_decodes_to_cleaned_texts(spark, texts, data_dir):
    decoded_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "sample", PieceTokenizer(spark).decode("ids")
    )
    cleaned_texts = {0: texts[0], 6: texts[6].replace(texts[0][:400], ""), 8: texts[8]}
    assert sorted(decoded_df.collect()) == [
        (doc_id, sample, text)
        for doc_id, text in cleaned_texts.items()
        for sample in (1, 2)
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input_and_null_rows(spark, data_dir, stage):
    docs_df = spark.createDataFrame(
        [(None,) * 5, (1, "word", None, None, None)], DOCUMENT_SCHEMA
    ).coalesce(1)
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
    expected = {1} if stage is corpus_pipeline.keep_known_languages else {None, 1}
    assert {row.doc_id for row in stage(spark, docs_df, data_dir).collect()} == expected
