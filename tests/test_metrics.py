"""Tests for window metrics, the alert rule and serving queries, using cases that can be verified by hand."""

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import parse_time, to_decimal, make_df, ticks, values
from tickloom.functions.clock import HOUR, MINUTE, micros_between, time_literal
from tickloom.functions.prices import stored_mean_price, sum_of_prices
from tickloom.functions.symbols import parse_symbol_setting
from tickloom.operators import metrics, watchlists
from tickloom.operators.bars import rolling_tick_metrics
from tickloom.schemas import PRICE, TABLE_SCHEMAS, TIMESTAMP_NTZ, build_schema


@pytest.fixture
def log(spark):
    def make_revision(metric_id, symbol, window_start, avg_price, tick_count):
        return (
            metric_id,
            symbol,
            parse_time(window_start),
            parse_time(window_start) + MINUTE,
            avg_price,
            avg_price,
            avg_price,
            10,
            tick_count,
            None,
        )

    rows = [
        make_revision(1, "A", "14:30", 100, 1),
        make_revision(2, "A", "14:31", 105, 9),
        make_revision(3, "A", "14:31", 106, 2),
        make_revision(4, "A", "14:30", 101, 2),
        make_revision(5, "a", "14:35", 7, 1),
        make_revision(6, "", "14:29", 8, 1),
    ]
    return make_df(spark, TABLE_SCHEMAS["stock_metrics"], rows)


def test_window_includes_start_and_excludes_end(spark):
    ticks_df = ticks(
        spark,
        ("A", 100, 10, "14:30:00"),
        ("A", 100, 20, "14:30:20"),
        ("A", 110, 30, "14:30:59.999999"),
        ("A", 105, 40, "14:31:00"),
    )
    assert values(metrics.window_metrics(ticks_df)) == [
        (
            "A",
            parse_time("14:30"),
            parse_time("14:31"),
            310 / 3,
            to_decimal(100),
            to_decimal(110),
            60,
            3,
        ),
        (
            "A",
            parse_time("14:31"),
            parse_time("14:32"),
            105.0,
            to_decimal(105),
            to_decimal(105),
            40,
            1,
        ),
    ]
    assert values(
        metrics.window_metrics(ticks_df, HOUR), "window_end", "tick_count"
    ) == [(parse_time("15:00"), 4)]


def test_pre_epoch_window_start_is_floored_to_minute(spark):
    metrics_df = metrics.window_metrics(
        ticks(spark, ("A", 1, 1, "1969-12-31T23:59:30"))
    )
    assert values(metrics_df, "window_start") == [parse_time("1969-12-31T23:59")]


def test_alert_rule_compares_max_price_to_mean_without_rounding(spark):
    prices_by_case = {
        "at the bound": [97, 103],
        "just below": [97.01, 102.99],
        "3% on paper only": [164.9, 175.1],
        "a drop among many": [100, 100, 100, 100, 90],
        "a drop that moves the mean": [100, 90],
        "one tick": [100],
        "zero mean": [-5, 5],
        "negative mean": [-100, -90],
    }
    ticks_df = ticks(
        spark,
        *(
            (case, price, 1, "14:30:10")
            for case, prices in prices_by_case.items()
            for price in prices
        ),
    )
    assert values(
        metrics.price_anomalies(ticks_df), "symbol", "price", "event_time"
    ) == [
        ("a drop that moves the mean", to_decimal(100), parse_time("14:31")),
        ("at the bound", to_decimal(103), parse_time("14:31")),
        ("negative mean", to_decimal(-90), parse_time("14:31")),
    ]


def test_stored_mean_rounds_half_away_from_zero(spark):
    prices = [("A", 1.0002), ("A", 1.0003), ("B", -1.0002), ("B", -1.0003)]
    totals_df = metrics.window_totals(
        ticks(spark, *((symbol, price, 1, "14:30") for symbol, price in prices))
    )
    assert values(totals_df.select(stored_mean_price().alias("mean"))) == [
        to_decimal("-1.0003"),
        to_decimal("1.0003"),
    ]


@pytest.mark.parametrize("price", ["99999999.9999", "-99999999.9999"])
def test_price_sum_is_exact_beyond_64_bits(spark, price):
    prices_df = spark.range(10_000_001).select(lit(price).cast(PRICE).alias("price"))
    assert (
        prices_df.agg(sum_of_prices("price")).first()[0]
        == to_decimal(price) * 10_000_001
    )


@pytest.mark.usefixtures("new_york_session")
def test_time_differences_are_exact_in_both_directions(spark):
    origin = parse_time("2025-03-09T02:30:00.25")
    times = [
        parse_time("0001-01-01T00:00:00.000001"),
        parse_time("2025-03-09T02:29:59.75"),
        parse_time("9999-12-31T23:59:59.999999"),
    ]
    times_df = make_df(
        spark, build_schema(time=TIMESTAMP_NTZ), [(time,) for time in times]
    )
    assert values(
        times_df.select(
            micros_between(time_literal(origin), col("time")).alias("micros")
        )
    ) == [(time - origin) // origin.resolution for time in times]


def test_rolling_window_includes_ties_and_excludes_lower_bound(spark):
    times = ["14:30:00", "14:30:00.000001", "14:35:00", "14:35:00", "14:40:00"]
    rolling_df = rolling_tick_metrics(
        ticks(spark, *(("A", n, 10**n, time) for n, time in enumerate(times)))
    )
    assert values(rolling_df, "id", "total_volume") == [
        (1, 1),
        (2, 11),
        (3, 1110),
        (4, 1110),
        (5, 10000),
    ]


def test_sliding_window_duration_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple"):
        metrics.sliding_totals(ticks(spark), 5 * MINUTE, 2 * MINUTE)


@pytest.mark.parametrize(
    ("setting", "entries"),
    [
        (" aa, ,Bb,\taa\n,", ["AA", "BB"]),
        (" straße ,b c", ["STRASSE", "B C"]),
        (" , ", []),
        ("", []),
    ],
)
def test_symbol_setting_and_stored_watchlist_parse_identically(spark, setting, entries):
    watchlist_df = watchlists.explode_watchlists(
        watchlists.single_watchlist(spark, setting)
    )
    assert parse_symbol_setting(setting) == entries
    assert values(watchlist_df, "row_no", "symbol") == list(enumerate(entries, 1))


def test_filter_by_setting_requires_exact_symbol_match(spark):
    ticks_df = ticks(
        spark, *((symbol, 1, 1, "14:30") for symbol in ["AA", "aa", " AA", "", "CC"])
    )
    assert values(watchlists.filter_by_setting(ticks_df, " aa,,"), "symbol") == ["AA"]
    assert watchlists.filter_by_setting(ticks_df, " , ").isEmpty()
