"""Schemas for the market tables. All timestamps are ``TIMESTAMP_NTZ`` values in UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 4)
PRICE_SUM = DecimalType(34, 4)
FRACTION = DecimalType(8, 4)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``, deduplicated by name."""
    field_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_cols: Column
) -> DataFrame:
    """Select and cast columns to match ``schema``, then append any ``extra_cols``."""
    return df.select(
        *(col(field.name).cast(field.dataType.simpleString()) for field in schema),
        *extra_cols
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _with_audit_columns(schema: StructType) -> StructType:
    return build_schema(build_schema(id=LONG), schema, created_at=TIMESTAMP_NTZ)


RECORD_SCHEMA = build_schema(
    record_offset=LONG,
    record_key=BINARY,
    record_value=BINARY,
    received_at=TIMESTAMP_NTZ,
)
RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    symbol=STRING,
    http_status=INT,
    body=STRING,
    fetched_at=TIMESTAMP_NTZ,
)
TICK_SCHEMA = build_schema(
    symbol=STRING, price=PRICE, volume=INT, event_time=TIMESTAMP_NTZ
)
METRIC_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    avg_price=PRICE,
    min_price=PRICE,
    max_price=PRICE,
    total_volume=LONG,
    tick_count=LONG,
)
ALERT_SCHEMA = build_schema(
    symbol=STRING,
    price=PRICE,
    avg_price=PRICE,
    pct_deviation=FRACTION,
    event_time=TIMESTAMP_NTZ,
)

# Partial window aggregates store the exact price sum instead of a rounded mean so that they can be merged.
WINDOW_TOTALS_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    price_sum=PRICE_SUM,
    min_price=PRICE,
    max_price=PRICE,
    total_volume=LONG,
    tick_count=LONG,
)

TABLE_SCHEMAS = {
    "tick_records": RECORD_SCHEMA,
    "candle_responses": RESPONSE_SCHEMA,
    "stock_ticks": _with_audit_columns(TICK_SCHEMA),
    "stock_metrics": _with_audit_columns(METRIC_SCHEMA),
    "stock_anomalies": _with_audit_columns(ALERT_SCHEMA),
    "watchlists": build_schema(watchlist_id=LONG, symbols=STRING),
    "history_requests": build_schema(
        request_id=LONG, symbol=STRING, row_limit=INT, requested_at=TIMESTAMP_NTZ
    ),
}
