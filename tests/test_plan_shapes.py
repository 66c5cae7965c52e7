"""Regression tests for the physical plan properties that queries rely on at scale."""

import pytest

from tickloom.queries import catalog

QUERIES = catalog()


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_ticks", 0),
        ("classify_responses", 0),
        ("newest_candle_ticks", 0),
        ("watchlist_ticks", 0),
        ("window_metrics", 1),
        ("price_anomalies", 1),
        ("ohlcv_bars", 2),
        ("exponential_averages", 3),
        ("max_drawdown", 3),
        ("alert_follow_through", 3),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(plan, name, shuffles):
    plan_text = plan(name)
    assert plan_text.count(") Exchange") == shuffles
    assert plan_text.count(") Scan parquet") == 1
    assert not any(
        operator in plan_text
        for operator in ("Python", "InArrow", "Join", "CartesianProduct")
    )


def test_window_metrics_uses_partial_hash_aggregation(plan):
    plan_text = plan("window_metrics")
    assert plan_text.count(") HashAggregate") == 2 and "partial_sum" in plan_text
    assert (
        "ReadSchema: struct<symbol:string,price:decimal(12,4),volume:int,event_time:timestamp_ntz>"
        in plan_text
    )


def test_ohlcv_bars_avoids_sort(plan):
    assert "Sort" not in plan("ohlcv_bars")


def test_ingest_lag_profile_uses_single_pruned_scan_without_sampling(plan):
    plan_text = plan("ingest_lag_profile")
    assert plan_text.count(") Scan parquet") == 1 and "Sample" not in plan_text
    assert (
        "ReadSchema: struct<id:bigint,symbol:string,event_time:timestamp_ntz>"
        in plan_text
    )


def test_latest_candle_query_prunes_unused_price_fields(plan):
    plan_text = plan("newest_candle_ticks")
    assert "4. close" in plan_text and "1. open" not in plan_text
