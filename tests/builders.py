"""Builders for small test tables. All symbols, prices and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import RECORD_SCHEMA, RESPONSE_SCHEMA, TABLE_SCHEMAS
from tickloom.sources.tables import table_path

TEST_DATE = "2025-03-05"
TIME_SERIES_KEY = "Time Series (1min)"


def parse_time(time: str | datetime) -> datetime:
    """Parse a full ISO timestamp, or a time such as ``14:30:05`` on ``TEST_DATE``."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{TEST_DATE}T{time}")


def to_decimal(number: float | str) -> Decimal:
    return Decimal(str(number))


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, coercing strings to timestamps and numbers to decimals as the schema requires."""
    rows, fields = list(rows), to_arrow_schema(schema)

    def coerce(value, data_type: pa.DataType):
        if value is not None and pa.types.is_timestamp(data_type):
            return parse_time(value)
        return (
            to_decimal(value)
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    return pa.table(
        [[coerce(row[i], f.type) for row in rows] for i, f in enumerate(fields)],
        schema=fields,
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: str, **rows_by_table: Iterable[Sequence]) -> None:
    """Write all market tables as Parquet. Tables not passed in are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(data_dir, name),
        )


def ticks(
    spark: SparkSession,
    *rows: tuple[str, float, int, str | datetime],
    first_id: int = 1,
) -> DataFrame:
    """Build a ``stock_ticks`` DataFrame from ``(symbol, price, volume, time)`` tuples, with sequential ids."""
    return make_df(
        spark,
        TABLE_SCHEMAS["stock_ticks"],
        [(n, *row, None) for n, row in enumerate(rows, first_id)],
    )


def make_message(symbol: str, price: float, volume: int, time: str | datetime) -> bytes:
    fields = {
        "symbol": symbol,
        "price": price,
        "volume": volume,
        "event_time": f"{parse_time(time).isoformat()}+00:00",
    }
    return json.dumps(fields).encode()


def make_records(
    spark: SparkSession, *values: tuple | bytes | None, first_offset: int = 0
) -> DataFrame:
    """Build message records from ``(symbol, price, volume, time)`` tuples or raw payloads, with sequential offsets."""
    encoded = (
        make_message(*value) if isinstance(value, tuple) else value for value in values
    )
    return make_df(
        spark,
        RECORD_SCHEMA,
        [(n, b"key", value, "15:00") for n, value in enumerate(encoded, first_offset)],
    )


def make_bar(
    close: float | str | None, volume: float | str | None = 100, **overrides: str
) -> dict:
    prices = {
        "1. open": overrides.get("open", close),
        "2. high": overrides.get("high", close),
        "3. low": close,
    }
    fields = {**prices, "4. close": close, "5. volume": volume}
    return {name: str(value) for name, value in fields.items() if value is not None}


def make_response_body(bars: Mapping[str, dict]) -> str:
    """Build a vendor JSON response body from bars keyed by timestamp."""
    return json.dumps(
        {
            TIME_SERIES_KEY: {
                str(parse_time(time)): fields for time, fields in bars.items()
            }
        }
    )


def responses(
    spark: SparkSession,
    *rows: tuple[str, str | None],
    first_id: int = 1,
    time: str = "15:00",
) -> DataFrame:
    """Build a DataFrame of raw API responses from ``(symbol, body)`` tuples, all with HTTP status 200."""
    return make_df(
        spark,
        RESPONSE_SCHEMA,
        [
            (n, symbol, 200, body, time)
            for n, (symbol, body) in enumerate(rows, first_id)
        ],
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as scalars for a single column."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    column_values = [column.to_pylist() for column in sorted_table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )
