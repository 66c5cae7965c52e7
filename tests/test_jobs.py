"""Check that rerunning or reordering batch jobs neither duplicates nor loses data."""

from datetime import date

import pytest

from tests.builders import (
    parse_time,
    make_bar,
    to_decimal,
    make_df,
    make_records,
    make_response_body,
    responses,
    ticks,
    values,
)
from tickloom.jobs import publish, rebuild, recovery
from tickloom.jobs.candle_history import CandleHistory
from tickloom.operators.metrics import as_metrics, window_metrics, window_totals
from tickloom.operators.watchlists import single_watchlist
from tickloom.operators.wire import valid_ticks
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.versioned import totals_table


@pytest.fixture
def log(spark):
    rows = [
        (1, "A", "14:30", "14:31", 50, 50, 50, 5, 1, None),
        (2, "A", "14:30", "14:31", 100, 90, 110, 30, 3, None),
        (3, "B", "14:30", "14:31", 7, 7, 7, 1, 1, None),
    ]
    return make_df(spark, TABLE_SCHEMAS["stock_metrics"], rows)


def test_quarantines_alert_with_overflowing_score(spark, tmp_path):
    store = rebuild.backfill_market_store(
        make_records(spark, ("A", 100, 1, "14:30"), ("A", -99.9998, 1, "14:30")),
        tmp_path,
    )
    assert store.alerts.read().isEmpty()
    assert values(store.rejected_alerts.read(), "score") == [pytest.approx(999_999)]


def test_compacting_twice_leaves_one_row_per_window(log, tmp_path):
    for _ in range(2):
        table = rebuild.compact_metrics(log, tmp_path)
    assert values(table.read(), "symbol", "id", "revisions") == [
        ("A", 2, 2),
        ("B", 3, 1),
    ]


def test_archive_overwrites_only_selected_date_partition(spark, tmp_path):
    monday_tick = ("A", 1, 1, "2025-03-10T23:59:59.999999")
    tuesday_tick = ("A", 1, 1, "2025-03-11T00:00")
    rebuild.archive_ticks(
        ticks(spark, monday_tick, monday_tick, tuesday_tick), tmp_path
    )
    rebuild.archive_ticks(
        ticks(spark, tuesday_tick, tuesday_tick, tuesday_tick, monday_tick, first_id=7),
        tmp_path,
        [date(2025, 3, 11)],
    )
    assert values(
        rebuild.read_archive(spark, tmp_path), "trade_date", "id", "copies"
    ) == [
        (date(2025, 3, 10), 1, 2),
        (date(2025, 3, 11), 7, 3),
    ]
    assert len(list(tmp_path.glob("trade_date=*"))) == 2


def test_merge_ticks_is_idempotent(spark, log, tmp_path):
    recovery.MetricsTable(spark, tmp_path).start_from(log)
    for _ in range(2):
        table = recovery.MetricsTable(spark, tmp_path)
        table.merge_ticks(
            ticks(spark, ("A", 120, 4, "14:30:10"), ("C", 9, 2, "14:30:10")),
            load="catch-up",
        )
    assert values(
        table.read("catch-up"), "symbol", "avg_price", "tick_count", "merge_action"
    ) == [
        ("A", 105.0, 4, "updated"),
        ("B", 7.0, 1, "kept"),
        ("C", 9.0, 1, "inserted"),
    ]


def test_repair_late_windows_is_idempotent(spark, tmp_path):
    on_time_rows = [("A", 100, 1, "14:30:01"), ("A", 5, 1, "14:31:01")]
    all_ticks_df = ticks(
        spark, *on_time_rows, ("A", 110, 1, "14:30:02"), ("B", 1, 1, "2025-03-04T10:00")
    )
    table = totals_table(spark, tmp_path)
    table.replace(window_totals(ticks(spark, *on_time_rows)))

    repaired_df = recovery.repair_late_windows(table, all_ticks_df)
    assert values(
        repaired_df, "symbol", "dropped_ticks", "was_anomaly", "is_anomaly"
    ) == [
        ("A", 1, False, True),
        ("B", 1, False, False),
    ]
    assert recovery.repair_late_windows(table, all_ticks_df).isEmpty()
    assert values(as_metrics(table.read())) == values(window_metrics(all_ticks_df))


@pytest.mark.parametrize("loads", [[(1, 2, 3)], [(3,), (1, 3), (2,), (1, 2)]])
def test_candle_history_is_independent_of_load_order_and_batching(
    spark, tmp_path, loads
):
    bars_per_response = [
        {"09:30": make_bar(1), "09:31": make_bar(2)},
        {"09:31": make_bar(2.5)},
        {"09:30": make_bar(1), "09:31": make_bar(2)},
    ]
    responses_df = responses(
        spark, *(("A", make_response_body(bars)) for bars in bars_per_response)
    )
    for response_ids in loads:
        CandleHistory(spark, tmp_path).load(
            responses_df.filter(responses_df.response_id.isin(*response_ids))
        )
    assert values(
        CandleHistory(spark, tmp_path).read(),
        "close_price",
        "response_id",
        "sightings",
        "revised",
    ) == [
        (to_decimal(1), 3, 2, False),
        (to_decimal(2), 3, 3, True),
    ]
