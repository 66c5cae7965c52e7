"""JDBC access to the market tables in a relational database."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from tickloom.plans.scratch import scratch_path
from tickloom.schemas import (
    ALERT_SCHEMA,
    LONG,
    METRIC_SCHEMA,
    STRING,
    TICK_SCHEMA,
    TIMESTAMP_NTZ,
    conform_to_schema,
    build_schema,
)
from tickloom.session import is_local_mode
from tickloom.sources.folders import Folder

SETTINGS_PREFIX = "spark.tickloom.jdbc."

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)
_JDBC_BATCH_SIZE = "10000"
_MAX_LITERAL_CHARS = 8000
_MAX_SQL_LIMIT = 2**63 - 1


@dataclass(frozen=True)
class _Dialect:
    """SQL syntax and connection properties specific to a JDBC subprotocol.

    Attributes:
        comparable: SQL expression templates that must all match for two strings to be exactly equal.
        code_point_order: SQL expression template that sorts strings by code point, if supported.
        escapes: Whether to use ``E'...'`` literals, whose backslash handling is independent of server settings.
    """

    text_type: str
    now: str
    uses_machine_zone: bool
    comparable: tuple[str, ...]
    code_point_order: str | None
    escapes: bool
    properties: Mapping[str, str]

    def literal(self, text: str) -> str:
        """Format ``text`` as an escaped SQL string literal."""
        if self.escapes:
            # PostgreSQL cannot store NUL characters, so a string containing one can never match.
            return (
                "NULL"
                if "\0" in text
                else "E'{}'".format(text.replace("\\", "\\\\").replace("'", "''"))
            )
        chunks = (
            text[offset : offset + _MAX_LITERAL_CHARS]
            for offset in range(0, len(text) + 1, _MAX_LITERAL_CHARS)
        )
        return " || ".join(
            "CAST('{}' AS CLOB(64K))".format(chunk.replace("'", "''"))
            for chunk in chunks
        )


_DIALECTS = {
    "postgresql": _Dialect(
        text_type="TEXT",
        now="(CURRENT_TIMESTAMP AT TIME ZONE 'UTC')",
        uses_machine_zone=False,
        comparable=("{}",),
        code_point_order='{} COLLATE "C"',
        escapes=True,
        properties={
            "driver": "org.postgresql.Driver",
            "stringtype": "unspecified",
            "reWriteBatchedInserts": "true",
        },
    ),
    # Derby cannot compare CLOBs, and it ignores trailing spaces when comparing other string types.
    "derby": _Dialect(
        text_type="CLOB",
        now="CURRENT_TIMESTAMP",
        uses_machine_zone=True,
        comparable=("CAST({} AS VARCHAR(32672))", "LENGTH({})"),
        code_point_order=None,
        escapes=False,
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    ),
}


def embedded_database_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL of a new embedded Derby database in the checkpoint directory.

    Only the process that opens it can access it, so this returns ``None`` unless in local mode on a local disk.
    """
    folder = Folder(spark, scratch_path(spark, "database"))
    if not is_local_mode(spark) or not folder.is_on_local_disk():
        return None
    return f"jdbc:derby:{folder.path.removeprefix('file:')};create=true"


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC URL, table name and credentials. ``connections`` limits how many tasks connect concurrently."""

    url: str = field(repr=False)
    table: str = "stock_ticks"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    def __post_init__(self):
        if not _TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"Not a plain table name: {self.table!r}")
        if not self.url.startswith(tuple(f"jdbc:{name}:" for name in _DIALECTS)):
            raise ValueError(
                f"The address must be a JDBC URL for one of: {', '.join(_DIALECTS)}"
            )

    @classmethod
    def from_session(
        cls, spark: SparkSession, default_url: str | None = None
    ) -> "DatabaseSettings":
        """Read ``url``, ``table``, ``user``, ``password`` and ``connections`` under ``spark.tickloom.jdbc.``."""

        def get_setting(name: str, default=None):
            return spark.conf.get(SETTINGS_PREFIX + name, None) or default

        url = get_setting("url", default_url)
        if url is None:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to the address of the database."
            )
        connections = int(get_setting("connections", cls.connections))
        return cls(
            url,
            get_setting("table", cls.table),
            get_setting("user"),
            get_setting("password"),
            connections,
        )


class DatabaseTable:
    """A JDBC table with database-generated ``id`` and ``created_at`` columns. All other columns are ``NOT NULL``.

    Timestamps are transferred as strings because JDBC converts them through the system time zone. The last
    timestamp column in the schema (the event time or window end) is the time column for filtering and ordering.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: DatabaseSettings,
        schema: StructType = TICK_SCHEMA,
    ):
        self._spark = spark
        self._settings = settings
        self._schema = schema
        self._stored = build_schema(
            build_schema(id=LONG), schema, created_at=TIMESTAMP_NTZ
        )
        self._time = [
            column.name for column in schema if column.dataType == TIMESTAMP_NTZ
        ][-1]
        self._dialect = _DIALECTS[settings.url.split(":")[1]]
        credentials = {"user": settings.user, "password": settings.password}
        self._properties = {
            **self._dialect.properties,
            **{k: v for k, v in credentials.items() if v is not None},
        }

    def definition(self) -> str:
        """Return the ``CREATE TABLE`` statement."""
        columns = [
            "id BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY",
            *(
                f"{column.name} {self._sql_type(column.dataType)} NOT NULL"
                for column in self._schema
            ),
            f"created_at TIMESTAMP DEFAULT {self._dialect.now}",
        ]
        return f"CREATE TABLE {self._settings.table} ({', '.join(columns)})"

    def create_if_missing(self) -> None:
        """Create the table and an index on its time column if the table does not exist."""
        self._require_utc()
        table, time_col = self._settings.table, self._time
        with self._connection() as connection:
            if not self._exists(connection):
                with closing(connection.createStatement()) as statement:
                    statement.executeUpdate(self.definition())
                    statement.executeUpdate(
                        f"CREATE INDEX {table.rpartition('.')[2]}_newest ON {table} ({time_col} DESC)"
                    )

    def append(self, df: DataFrame) -> None:
        """Insert rows in one transaction per task. Batch ids are not tracked, so a retry may insert duplicates."""
        self._require_utc()
        typed_df = conform_to_schema(df, self._schema)
        jdbc_df = typed_df.withColumns(
            {
                c.name: col(c.name).cast(STRING)
                for c in self._schema
                if c.dataType == TIMESTAMP_NTZ
            }
        )
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(self._settings.connections),
        }
        jdbc_df.write.jdbc(
            self._settings.url,
            self._settings.table,
            "append",
            self._properties | options,
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the table in parallel, partitioned by ``id``, pushing down the ``[start, end)`` time filter."""
        settings = self._settings
        time_bounds = {">=": start, "<": end}
        predicates = [
            f"{self._time} {op} CAST('{ts.isoformat(' ')}' AS TIMESTAMP)"
            for op, ts in time_bounds.items()
            if ts
        ]
        statement = (
            f"{self._select()} WHERE {' AND '.join(predicates)}"
            if predicates
            else self._select()
        )
        # Query MIN and MAX separately so that each can be read from the primary key index.
        bound_queries = (
            f"(SELECT {agg}(id) AS id FROM {settings.table}) ids"
            for agg in ("MIN", "MAX")
        )
        reader = self._spark.read.options(**self._properties)
        min_id, max_id = (
            reader.jdbc(settings.url, query).first()[0] or 0 for query in bound_queries
        )
        id_bounds = {"lowerBound": min_id, "upperBound": max_id + settings.connections}
        return self._fetch(
            statement,
            partitionColumn="id",
            numPartitions=settings.connections,
            **id_bounds,
        )

    def newest(
        self,
        limit: int,
        tiebreakers: Sequence[str] = ("id",),
        symbol: str | None = None,
    ) -> DataFrame:
        """Return the rows selected by :meth:`newest_statement`, in no particular order."""
        return self._fetch(self.newest_statement(limit, tiebreakers, symbol))

    def newest_statement(
        self,
        limit: int,
        tiebreakers: Sequence[str] = ("id",),
        symbol: str | None = None,
    ) -> str:
        """Build a query for the latest ``limit`` rows, optionally filtered by ``symbol``.

        Ties are broken by symbol, then by ``tiebreakers`` descending. If the database cannot sort symbols by code
        point, the query also returns all rows tied at the cutoff timestamp.
        """
        dialect = self._dialect
        table = self._settings.table
        time_col = self._time
        limit_clause = f"FETCH FIRST {min(max(limit, 1), _MAX_SQL_LIMIT):d} ROWS ONLY"
        tiebreak_order = ", ".join(f"{table}.{name} DESC" for name in tiebreakers)
        if symbol is not None:
            literal = dialect.literal(symbol)
            predicate = " AND ".join(
                f"{template.format('symbol')} = {template.format(literal)}"
                for template in dialect.comparable
            )
            return f"{self._select()} WHERE {predicate} ORDER BY {table}.{time_col} DESC, {tiebreak_order} {limit_clause}"
        if dialect.code_point_order:
            symbol_order = dialect.code_point_order.format("symbol")
            return f"{self._select()} ORDER BY {table}.{time_col} DESC, {symbol_order}, {tiebreak_order} {limit_clause}"
        latest_times_sql = f"SELECT {time_col} AS kept FROM {table} ORDER BY {time_col} DESC {limit_clause}"
        return f"{self._select()} WHERE {time_col} >= (SELECT MIN(kept) FROM ({latest_times_sql}) newest)"

    def newest_per_symbol(self) -> DataFrame:
        """Return the rows selected by :meth:`newest_per_symbol_statement`, in no particular order."""
        return self._fetch(self.newest_per_symbol_statement())

    def newest_per_symbol_statement(self) -> str:
        """Build a query for the latest row per symbol, breaking ties by highest ``id`` (last written)."""
        table, time_col = self._settings.table, self._time
        key_exprs = [template.format("symbol") for template in self._dialect.comparable]
        key_cols = ", ".join(f"key_{i}" for i in range(len(key_exprs)))
        keyed_sql = f"(SELECT id, {time_col}, {', '.join(f'{expr} AS key_{i}' for i, expr in enumerate(key_exprs))} FROM {table})"
        max_time_sql = f"(SELECT {key_cols}, MAX({time_col}) AS {time_col} FROM {keyed_sql} keyed GROUP BY {key_cols})"
        join_sql = f"{max_time_sql} newest JOIN {keyed_sql} keyed USING ({time_col}, {key_cols})"
        return f"{self._select()} JOIN (SELECT MAX(id) AS last_id FROM {join_sql} GROUP BY {key_cols}) chosen ON id = last_id"

    def _select(self) -> str:
        cast_template = "CAST({0} AS VARCHAR(32)) AS {0}_text"
        columns = (
            cast_template.format(c.name) if c.dataType == TIMESTAMP_NTZ else c.name
            for c in self._stored
        )
        return f"SELECT {', '.join(columns)} FROM {self._settings.table}"

    def _fetch(self, statement: str, **options: str | int) -> DataFrame:
        # CLOBs cannot be compared or sorted in SQL, so disable predicate and limit pushdown for dialects that use them.
        pushdown_options = dict.fromkeys(
            ["pushDownPredicate", "pushDownLimit"], self._dialect.text_type != "CLOB"
        )
        reader = self._spark.read.options(
            fetchsize=_JDBC_BATCH_SIZE,
            **self._properties,
            **pushdown_options,
            **options,
        )
        df = reader.jdbc(self._settings.url, f"({statement}) stored")
        return conform_to_schema(df.toDF(*self._stored.names), self._stored)

    def _sql_type(self, data_type: DataType) -> str:
        return {STRING: self._dialect.text_type, TIMESTAMP_NTZ: "TIMESTAMP"}.get(
            data_type, data_type.simpleString().upper()
        )

    def _require_utc(self) -> None:
        """Require a UTC JVM for embedded databases, which use JVM local time and cannot store times in a DST gap."""
        if self._dialect.uses_machine_zone:
            zone = self._spark._jvm.java.time.ZoneId.systemDefault()
            if zone.normalized().getId() != "Z":
                raise RuntimeError(
                    f"Embedded Derby cannot keep UTC in {zone}. Start the JVM with -Duser.timezone=UTC."
                )

    def _exists(self, connection) -> bool:
        metadata = connection.getMetaData()
        normalize_case = (
            str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
        )
        namespace, _, name = normalize_case(self._settings.table).rpartition(".")
        with closing(
            metadata.getTables(None, namespace or connection.getSchema(), name, None)
        ) as result_set:
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    return True
        return False

    @contextmanager
    def _connection(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        # Use the context class loader because it includes the JARs passed to spark-submit.
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self._properties["driver"])
        )
        with closing(
            driver_class.newInstance().connect(self._settings.url, properties)
        ) as connection:
            yield connection


class MarketDatabase:
    """The configured tick table, plus ``stock_metrics`` and ``stock_anomalies`` in the same database schema."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        namespace = "".join(settings.table.rpartition(".")[:2])
        self.ticks = DatabaseTable(spark, settings, TICK_SCHEMA)
        self.metrics = DatabaseTable(
            spark, replace(settings, table=f"{namespace}stock_metrics"), METRIC_SCHEMA
        )
        self.alerts = DatabaseTable(
            spark, replace(settings, table=f"{namespace}stock_anomalies"), ALERT_SCHEMA
        )

    def create_missing_tables(self) -> None:
        """Create the tick, metric and alert tables if they do not exist."""
        for table in (self.ticks, self.metrics, self.alerts):
            table.create_if_missing()

    def serving_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the ticks, metrics and alerts with their database-generated ids."""
        return self.ticks.read(), self.metrics.read(), self.alerts.read()
