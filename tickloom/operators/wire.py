"""Encode, decode and validate the tick wire format: the symbol as record key and a JSON object as value.

All functions support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tickloom.functions.clock import format_iso_time, parse_iso_time
from tickloom.plans.barriers import compute_once
from tickloom.schemas import PRICE, RECORD_SCHEMA, TICK_SCHEMA

ACCEPTED = "accepted"
MALFORMED = "malformed"
MESSAGE_SCHEMA = "symbol string, price double, volume int, event_time string"

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_flawed", "allowSingleQuotes": "false"}
# Tokens that Spark parses as non-finite numbers, whether or not they are quoted.
_NON_FINITE_PATTERN = r"[+-]?(?:NaN|Infinity|INF)"


def message_text() -> Column:
    """Decode the record value as a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(col("record_value").cast("string"))


def message_fields(text: Column) -> Column:
    """Parse a message's top-level fields into a string map, or return null if it is not a JSON object."""
    return from_json(text, "map<string, string>", _JSON_OPTIONS)


def decode_ticks(records: DataFrame) -> DataFrame:
    """Add ``is_object`` and the four tick fields. Fields that are missing or have the wrong type are null.

    Valid messages are parsed once. Only the few invalid ones are reparsed to classify the error.
    """
    parsed = compute_once(
        records,
        _message=from_json(
            message_text(), f"{MESSAGE_SCHEMA}, _flawed string", _JSON_OPTIONS
        ),
    )
    message = col("_message")
    price = col("_message.price")
    is_well_formed = message.isNotNull() & message["_flawed"].isNull()
    # Replace non-finite tokens with 0 to detect quoting: an unquoted 0 parses as a number, but a quoted one does not.
    reparsed = from_json(
        regexp_replace(message_text(), _NON_FINITE_PATTERN, "0"), "price double"
    )
    is_number = (F.abs(price) < float("inf")) | (
        price.isNotNull() & reparsed["price"].isNotNull()
    )
    return compute_once(
        parsed,
        is_object=is_well_formed | message_fields(message_text()).isNotNull(),
        symbol=message["symbol"],
        price=when(is_number, price),
        volume=message["volume"],
        event_time=parse_iso_time(message["event_time"]),
    ).select(
        *records.columns,
        "is_object",
        *(when(col("is_object"), col(n)).alias(n) for n in TICK_SCHEMA.names),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Decode records into storage types and add a ``verdict``: ``accepted``, or the first validation error.

    Raw bytes are retained only for rejected records, so the result is cheap to store.
    """
    validated = validate_records_with_bytes(records)
    is_rejected = col("verdict") != ACCEPTED
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in ("record_key", "record_value")}
    )


def validate_records_with_bytes(records: DataFrame) -> DataFrame:
    """Validate records like :func:`validate_records`, but retain the raw bytes of every record."""
    return validate_ticks(decode_ticks(records))


def validate_ticks(decoded: DataFrame) -> DataFrame:
    """Cast decoded fields to their storage types and add a validation ``verdict`` to each record."""
    typed = compute_once(decoded, price=col("price").try_cast(PRICE))
    verdict = (
        when(~col("is_object"), MALFORMED)
        .when(col("symbol").isNull(), "bad_symbol")
        .when(col("price").isNull(), "bad_price")
        .when(col("volume").isNull(), "bad_volume")
        .when(col("event_time").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    return typed.withColumn("verdict", verdict).drop("is_object")


def accepted_ticks(validated: DataFrame) -> DataFrame:
    """Return the ticks that passed validation, with their offset and arrival time."""
    return validated.filter(col("verdict") == ACCEPTED).select(
        "record_offset", *TICK_SCHEMA.names, "received_at"
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw bytes and verdict."""
    return validated.filter(col("verdict") != ACCEPTED).select(
        *RECORD_SCHEMA.names, "verdict"
    )


def valid_ticks(records: DataFrame) -> DataFrame:
    """Decode and validate wire records, and return the accepted ticks."""
    return accepted_ticks(validate_records_with_bytes(records))


def encode_ticks(ticks: DataFrame, source: str | None = None) -> DataFrame:
    """Add ``record_key`` and ``record_value``. If given, ``source`` is included in the JSON payload."""
    fields = [
        "symbol",
        "price",
        "volume",
        format_iso_time("event_time").alias("event_time"),
    ]
    if source is not None:
        fields.append(lit(source).alias("source"))
    return ticks.withColumns(
        {
            "record_key": col("symbol").cast("binary"),
            "record_value": to_json(struct(*fields)).cast("binary"),
        }
    )


def format_records(records: DataFrame) -> DataFrame:
    """Format records for inspection: key and value as strings, alongside the unvalidated message fields."""
    parsed = compute_once(
        records, _message=from_json(message_text(), f"{MESSAGE_SCHEMA}, source string")
    )
    string_cols = (col(name).cast("string") for name in ("record_key", "record_value"))
    return parsed.select("record_offset", *string_cols, "_message.*")
