"""Check that each query with a SQL definition returns the same rows as that SQL does in DuckDB."""

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.awkward import LARGE_DATA_CONF, NEW_YORK_TIMEZONE_CONF
from tests.builders import make_bar, make_response_body, write_tables
from tests.compare import assert_same_rows, run_sql
from tickloom.operators.history import answer_history_requests
from tickloom.queries import catalog
from tickloom.queries.definitions import has_sql_definition, sql_definition
from tickloom.session import configured
from tickloom.sources.tables import read_table

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
# Sweep queries return a fixed parameter grid even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"threshold_sweep": 20, "watermark_loss_sweep": 7}


def run_queries_concurrently(
    spark: SparkSession,
    data_dir: str,
    request: pytest.FixtureRequest,
    conf: Mapping[str, str],
) -> dict[str, Future[pa.Table]]:
    """Run the queries for all selected tests that use the requesting fixture.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        with configured(session, conf):
            return QUERIES[name](session, data_dir).toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_results(spark, small_dir, request):
    return run_queries_concurrently(spark, small_dir, request, {})


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, request):
    return run_queries_concurrently(
        spark, awkward_dir, request, LARGE_DATA_CONF | NEW_YORK_TIMEZONE_CONF
    )


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory, request):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    write_tables(data_dir)
    return run_queries_concurrently(spark, data_dir, request, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, small_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(sql_definition(name), small_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(awkward_results, awkward_dir, name):
    expected = run_sql(sql_definition(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.usefixtures("as_if_large")
def test_short_histories_propagate_across_slices(spark, awkward_dir):
    requests_df, metrics_df = (
        read_table(spark, awkward_dir, name)
        for name in ("history_requests", "stock_metrics")
    )
    expected = run_sql(sql_definition("answer_history_requests"), awkward_dir)
    assert_same_rows(answer_history_requests(requests_df, metrics_df), expected)


def test_candles_match_sql_across_dst_transitions(spark, tmp_path):
    times = [
        f"{day}T0{hour}:30" for day in ("2025-03-09", "2025-11-02") for hour in range(4)
    ]
    write_tables(
        tmp_path,
        candle_responses=[
            (n, "A", 200, make_response_body({t: make_bar(1)}), t)
            for n, t in enumerate(times)
        ],
    )
    name = "newest_candle_ticks"
    assert_same_rows(
        QUERIES[name](spark, tmp_path), run_sql(sql_definition(name), tmp_path)
    )
