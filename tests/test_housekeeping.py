"""Tests for compaction, retention and quarantine recovery, with interruptions and reruns. Bad records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.builders import parse_time, to_decimal, make_df, make_records, values
from tickloom.jobs.housekeeping import (
    compact_log,
    expire_ticks,
    metrics_history,
    recover_quarantine,
)
from tickloom.jobs.recovery import tick_table
from tickloom.operators.wire import validate_records
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.logs import AppendLog

TIMES = [
    "2025-03-03T10:00",
    "2025-03-03T11:00",
    "2025-03-04T10:00",
    "2025-03-04T10:00:59.999999",
    "2025-03-05T10:00",
]


def make_tick_batch(spark, batch_id, *times):
    rows = [
        (10 * batch_id + index, "A", batch_id + 1, 1, time, times[-1])
        for index, time in enumerate(times)
    ]
    return make_df(spark, TABLE_SCHEMAS["stock_ticks"], rows)


def list_parquet_files(directory: Path) -> set[str]:
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def interrupt_before_rewrite(monkeypatch, job, *args):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(AppendLog, "rewrite", raise_interrupted)
        job(*args)


@pytest.fixture
def log(spark, tmp_path):
    log = tick_table(spark, tmp_path / "log")
    for batch_id, time in enumerate(TIMES):
        log.append(make_tick_batch(spark, batch_id, time), batch_id)
    return log


class TestCompaction:
    def test_writes_one_file_per_old_date_and_is_idempotent(self, spark, log, tmp_path):
        rows = values(log.read())
        files_before = list_parquet_files(tmp_path)
        compact_log(log, date(2025, 3, 5))
        files_after = list_parquet_files(tmp_path)
        assert sorted(Path(name).parent.name for name in files_after) == [
            "batch_id=4",
            "label=2025-03-03",
            "label=2025-03-04",
        ]
        assert len(files_before & files_after) == 1

        log.append(make_tick_batch(spark, 0, TIMES[0]), 0)
        compact_log(log, date(2025, 3, 5))
        assert (
            values(log.read()) == rows and list_parquet_files(tmp_path) == files_after
        )

    def test_merges_late_batch_into_its_date_and_continues_batch_ids(
        self, spark, log, tmp_path
    ):
        compact_log(log, date(2025, 3, 6))
        log.append(make_tick_batch(spark, 5, TIMES[0]))
        compact_log(log, date(2025, 3, 6))
        assert (
            values(log.read(), "batch_id") == list(range(6))
            and len(list_parquet_files(tmp_path)) == 3
        )

    def test_supersedes_directories_from_another_run_without_deleting_them(
        self, spark, log, tmp_path
    ):
        rows = values(log.read())
        files_before = list_parquet_files(tmp_path)
        other_log = tick_table(spark, tmp_path / "log")
        compact_log(other_log, date(2025, 3, 4))
        assert values(log.read()) == rows and files_before < list_parquet_files(
            tmp_path
        )
        assert [Path(path).name for path in other_log.superseded_paths()] == [
            "batch_id=0",
            "batch_id=1",
        ]
        log.remove_own_superseded()
        assert other_log.superseded_paths() == []

    def test_rejects_stream_that_missed_compacted_batches(self, log):
        compact_log(log, date(2025, 3, 4))
        assert log.stream(after=1).isStreaming
        with pytest.raises(ValueError, match="compacted up to batch 1"):
            log.stream(after=0)


class TestRetention:
    def test_aggregates_expired_ticks_and_leaves_later_files_untouched(
        self, spark, log, tmp_path
    ):
        log.append(make_tick_batch(spark, 5, "2025-03-04T10:00:30", "2025-03-04T10:01"))
        history = metrics_history(spark, tmp_path / "history")
        files_before = list_parquet_files(tmp_path / "log")
        for _ in range(2):
            expire_ticks(log, history, parse_time("2025-03-04T10:01"))
        assert values(log.read(), "id") == [40, 51]
        assert values(
            history.read(),
            "window_start",
            "avg_price",
            "min_price",
            "max_price",
            "tick_count",
        ) == [
            (parse_time(TIMES[0]), 1.0, to_decimal(1), to_decimal(1), 1),
            (parse_time(TIMES[1]), 2.0, to_decimal(2), to_decimal(2), 1),
            (parse_time(TIMES[2]), 13 / 3, to_decimal(3), to_decimal(6), 3),
        ]
        files_after = list_parquet_files(tmp_path / "log")
        assert len(files_after) == 2 and [
            Path(name).parent.name for name in files_before & files_after
        ] == ["batch_id=4"]

    @pytest.mark.parametrize(
        ("cutoff", "counts"),
        [("03T10:30", [2, 1]), ("04T00:00", [2, 1]), ("05T00:00", [2, 1, 2])],
    )
    def test_does_not_double_count_after_interruption_and_late_batch(
        self, spark, log, tmp_path, monkeypatch, cutoff, counts
    ):
        history = metrics_history(spark, tmp_path / "history")
        interrupt_before_rewrite(
            monkeypatch, expire_ticks, log, history, parse_time("2025-03-04T00:00")
        )
        log.append(make_tick_batch(spark, 5, TIMES[0]))
        expire_ticks(log, history, parse_time(f"2025-03-{cutoff}"))
        assert [
            count for _, count in values(history.read(), "window_start", "tick_count")
        ] == counts
        assert log.read().count() == 6 - sum(counts)

    def test_rejects_cutoff_not_aligned_to_minute(self, spark, tmp_path):
        with pytest.raises(ValueError, match="whole minute"):
            expire_ticks(
                tick_table(spark, tmp_path),
                metrics_history(spark, tmp_path),
                parse_time("10:00:30"),
            )
