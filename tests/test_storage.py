"""Tests for logs, versioned tables, Kafka topics and the database. All credentials and addresses are fake."""

import json
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import (
    make_arrow_table,
    parse_time,
    make_df,
    make_records,
    ticks,
    values,
)
from tickloom.operators.metrics import window_totals
from tickloom.operators.wire import validate_records
from tickloom.schemas import (
    LONG,
    METRIC_SCHEMA,
    TABLE_SCHEMAS,
    TICK_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from tickloom.session import configured
from tickloom.sources.database import (
    DatabaseSettings,
    DatabaseTable,
    embedded_database_url,
)
from tickloom.sources.logs import BATCHES_PER_PERIOD, AppendLog
from tickloom.sources.partials import PartialLog
from tickloom.sources.versioned import LoadId, VersionedTable

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=LONG)
POSTGRESQL_URL = "jdbc:postgresql://db.example/market"
SYMBOLS = ["A", "A ", "A\t", "", "É", "X' OR '1'='1", "\\'; --"]
REVISIONS = [
    (s, f"14:3{m}", f"14:3{m + 1}", 1, 1, 1, 1, count)
    for s in SYMBOLS
    for m in range(5)
    for count in (1, 2)
]


def pairs(spark, *rows):
    return make_df(spark, KEY_VALUE_SCHEMA, rows)


def make_failing_df(spark):
    return spark.range(4).select(
        col("id").alias("key"), raise_error("made-up fault").cast(LONG).alias("value")
    )


def list_entry_names(directory: Path) -> list[str]:
    return sorted(entry.name for entry in directory.iterdir())


class TestAppendLog:
    def test_append_is_idempotent_and_sets_created_at(self, spark, tmp_path):
        log = AppendLog(spark, tmp_path, KEY_VALUE_SCHEMA)
        started_at = datetime.now(UTC).replace(tzinfo=None)
        log.append(pairs(spark, (1, 10)), batch_id=3)
        log.append(pairs(spark, (1, 99)), batch_id=3)
        log.append(pairs(spark, (2, 20)))
        assert values(log.read(), "batch_id", "value") == [(3, 10), (4, 20)]
        assert min(values(log.read(), "created_at")) >= started_at

    def test_empty_or_failed_batch_leaves_no_files(self, spark, tmp_path):
        log = AppendLog(spark, tmp_path, KEY_VALUE_SCHEMA)
        log.append(pairs(spark))
        with pytest.raises(PySparkException, match="made-up fault"):
            log.append(make_failing_df(spark))
        assert list_entry_names(tmp_path) == [] and log.read().isEmpty()

    def test_read_snapshot_excludes_later_batches(self, spark, tmp_path):
        log = AppendLog(spark, tmp_path, KEY_VALUE_SCHEMA)
        log.append(pairs(spark, (1, 10)))
        snapshot_df = log.read()
        log.append(pairs(spark, (2, 20)))
        assert values(snapshot_df.unionByName(log.read()), "key") == [1, 1, 2]

    def test_append_or_divert_completes_partial_write_on_retry(self, spark, tmp_path):
        def raise_connection_error(_df):
            raise ConnectionError

        odd_keys_log = AppendLog(spark, tmp_path / "odd", KEY_VALUE_SCHEMA)
        df = pairs(spark, (1, 10), (2, 20), (None, 30))
        with pytest.raises(ConnectionError):
            odd_keys_log.append_or_divert(
                df,
                col("key") % 2 == 1,
                AppendLog(
                    spark, tmp_path / "rest", KEY_VALUE_SCHEMA, raise_connection_error
                ),
                0,
            )
        diverted_log = AppendLog(spark, tmp_path / "rest", KEY_VALUE_SCHEMA)
        assert odd_keys_log.has(0) and not diverted_log.has(0)
        odd_keys_log.append_or_divert(df, col("key") % 2 == 1, diverted_log, 0)
        assert (
            values(odd_keys_log.read(), "value"),
            values(diverted_log.read(), "value"),
        ) == ([10], [20, 30])


def test_partial_log_compaction_preserves_sums(spark, tmp_path, monkeypatch):
    def sum_by_time(df):
        return df.groupBy("time").agg(F.sum("value").alias("value"))

    monkeypatch.setattr("tickloom.sources.partials._MAX_PIECES_PER_DATE", 2)
    schema = build_schema(time=TIMESTAMP_NTZ, value=LONG)
    table = PartialLog(spark, tmp_path, schema, "time", sum_by_time)
    for period in (0, 1, 1, 2, 3, 4, 0):
        table.add(
            make_df(spark, schema, [("14:30", 1), ("2025-03-04T09:00", 10)]),
            period * BATCHES_PER_PERIOD + 1,
        )
    assert values(table.read(), "value") == [5, 50]
    assert values(
        table.read_around(make_df(spark, schema[:1], [("14:59",)])), "value"
    ) == [1, 1, 3]
    assert len({path.parent for path in tmp_path.rglob("*.parquet")}) == 6


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, tmp_path, KEY_VALUE_SCHEMA, partition=col("key") % 2
        )
        table.replace(pairs(spark, (1, 10), (2, 20), (3, 30)))
        return table

    def test_upsert_rewrites_only_affected_partitions(self, spark, table, tmp_path):
        snapshot_df = table.read()
        table.upsert(pairs(spark, (3, 31), (5, 50)), ["key"])
        assert values(table.read()) == [(1, 10), (2, 20), (3, 31), (5, 50)]
        assert values(snapshot_df) == [(1, 10), (2, 20), (3, 30)]
        assert [path.name for path in (tmp_path / "version=1").glob("part=*")] == [
            "part=1"
        ]

    def test_merge_is_idempotent_per_load_id(self, spark, table):
        def sum_by_key(existing_df, updates_df):
            return (
                existing_df.unionByName(updates_df)
                .groupBy("key")
                .agg(F.sum("value").alias("value"))
            )

        for sequence in (0, 0, 1, 0):
            table.merge(pairs(spark, (2, 1)), sum_by_key, LoadId("feed", sequence))
        assert values(table.read().filter("key = 2"), "value") == [22]

    def test_small_upsert_writes_one_file_despite_many_shuffle_partitions(
        self, spark, tmp_path
    ):
        updates_df = (
            spark.range(1000)
            .groupBy((col("id") % 500).alias("key"))
            .agg(F.count("*").alias("value"))
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "100"}):
            VersionedTable(spark, tmp_path, KEY_VALUE_SCHEMA).upsert(
                updates_df, ["key"]
            )
        assert len(list(tmp_path.rglob("*.parquet"))) == 1

    def test_failed_merge_leaves_table_unchanged(self, spark, table, tmp_path):
        with pytest.raises(PySparkException, match="made-up fault"):
            table.merge(
                pairs(spark, (2, 1)), lambda *_: make_failing_df(spark), LoadId("feed")
            )
        assert (
            list_entry_names(tmp_path) == ["version=0"]
            and table.last_applied("feed") == -1
        )

    def test_replace_drops_old_partitions_and_lists_superseded_paths(
        self, spark, table, tmp_path
    ):
        table.replace(pairs(spark, (4, 40)))
        assert values(table.read()) == [(4, 40)]
        assert table.superseded_paths() == [f"{tmp_path}/version=0"]


class TestDatabase:
    @pytest.fixture
    def new_york_machine(self, spark):
        jvm_timezone = spark._jvm.java.util.TimeZone
        original_timezone = jvm_timezone.getDefault()
        jvm_timezone.setDefault(jvm_timezone.getTimeZone("America/New_York"))
        yield
        jvm_timezone.setDefault(original_timezone)

    @pytest.mark.usefixtures("new_york_machine")
    def test_ddl_uses_timestamp_columns_and_derby_rejects_non_utc_jvm(self, spark):
        derby_table = DatabaseTable(
            spark, DatabaseSettings(embedded_database_url(spark))
        )
        for table in (
            derby_table,
            DatabaseTable(spark, DatabaseSettings(POSTGRESQL_URL)),
        ):
            assert (
                "event_time TIMESTAMP NOT NULL, created_at TIMESTAMP DEFAULT"
                in table.definition()
            )
        with pytest.raises(RuntimeError, match="user.timezone=UTC"):
            derby_table.create_if_missing()

    def test_postgresql_statements_apply_correct_order_and_limit(self, spark):
        table = DatabaseTable(
            spark, DatabaseSettings(POSTGRESQL_URL, "revisions"), METRIC_SCHEMA
        )
        rows = [(metric_id, *row, None) for metric_id, row in enumerate(REVISIONS)]
        with duckdb.connect() as connection:
            connection.register(
                "revisions", make_arrow_table(TABLE_SCHEMAS["stock_metrics"], rows)
            )

            def fetch_ids(statement: str) -> list[int]:
                return [row[0] for row in connection.sql(statement).fetchall()]

            latest_ids = {
                symbol: 10 * index + 9 for index, symbol in enumerate(SYMBOLS)
            }
            assert fetch_ids(table.newest_statement(3)) == [
                latest_ids[""],
                latest_ids[""] - 1,
                latest_ids["A"],
            ]
            assert sorted(fetch_ids(table.newest_per_symbol_statement())) == list(
                latest_ids.values()
            )
            for symbol in SYMBOLS:
                assert fetch_ids(table.newest_statement(2, symbol=symbol)) == [
                    latest_ids[symbol],
                    latest_ids[symbol] - 1,
                ]

    @pytest.mark.usefixtures("new_york_session")
    def test_ticks_round_trip_unchanged(self, spark):
        table = DatabaseTable(
            spark,
            DatabaseSettings(embedded_database_url(spark), "my_ticks", connections=3),
        )
        ticks_df = ticks(
            spark,
            (" pad ", -99999999.9999, 2**31 - 1, "2025-03-09T02:30:00.000001"),
            ("É\U0001f600" * 20_000, 0.0001, -1, "14:30"),
            ("", 1, 0, "1969-12-31T23:59:59.5"),
        )
        for _ in range(2):
            table.create_if_missing()
            table.append(ticks_df)
        assert values(table.read(), *TICK_SCHEMA.names) == values(
            ticks_df.unionByName(ticks_df), *TICK_SCHEMA.names
        )
        assert len(set(values(table.read().dropna(), "id"))) == 6
        assert table.read().filter("symbol = ' pad '").count() == 2
        age = datetime.now(UTC).replace(tzinfo=None) - min(
            values(table.read(), "created_at")
        )
        assert 0 <= age.total_seconds() < 600

    def test_settings_load_from_session_and_hide_password_in_repr(self, spark):
        jdbc_options = {
            "url": "jdbc:postgresql://db.example/market",
            "user": "reader",
            "password": "not-a-real-password",
        }
        with configured(
            spark,
            {
                f"spark.tickloom.jdbc.{name}": value
                for name, value in jdbc_options.items()
            },
        ):
            settings = DatabaseSettings.from_session(spark)
        assert settings == DatabaseSettings(**jdbc_options) and jdbc_options[
            "password"
        ] not in repr(settings)
        assert (
            "symbol TEXT NOT NULL, price DECIMAL(12,4) NOT NULL"
            in DatabaseTable(spark, settings).definition()
        )

    def test_rejects_invalid_settings(self, spark):
        with pytest.raises(ValueError, match="jdbc.url"):
            DatabaseSettings.from_session(spark)
        with pytest.raises(ValueError, match="table name"):
            DatabaseSettings("jdbc:derby:memory:x", "ticks; DROP TABLE ticks")
        with pytest.raises(ValueError, match="JDBC URL"):
            DatabaseSettings("postgresql://db.example/market")


def make_fake_kafka_source() -> type[DataSource]:
    """Return a fake data source with the Kafka connector's columns.

    Reads echo the options as JSON message values, and writes save each record to a file in the outbox directory.
    """

    def make_messages(options) -> list[tuple]:
        value = json.dumps(dict(options)).encode()
        timestamp = datetime(2025, 3, 5, 15, tzinfo=UTC)
        return [(b"key", value, partition, 7, timestamp) for partition in (0, 1)]

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.messages = make_messages(options)

        def read(self, partition):
            return iter(self.messages)

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.messages = make_messages(options)

        def initialOffset(self):
            return {"sent": 0}

        def read(self, start):
            return iter(self.messages[start["sent"] :]), {"sent": len(self.messages)}

        def readBetweenOffsets(self, start, end):
            return iter(self.messages[start["sent"] : end["sent"]])

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            for row in rows:
                Path(
                    self.options["outbox"],
                    f"{self.options['topic']}-{row.key.decode()}",
                ).write_bytes(row.value)
            return WriterCommitMessage()

    class BrokerStandIn(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    return BrokerStandIn
