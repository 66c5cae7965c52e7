"""Validate quote vendor responses and parse their one-minute bars.

All functions support both batch and streaming DataFrames, and none triggers a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from tickloom.functions.clock import EXCHANGE_ZONE, local_to_utc, parse_bar_time
from tickloom.operators.wire import encode_ticks
from tickloom.plans.barriers import compute_once
from tickloom.schemas import PRICE, RECORD_SCHEMA

OK = "ok"
RATE_LIMITED = "rate_limited"
VENDOR_SOURCE = "vendor"

# The vendor's field names.
_NOTE_FIELD = "Note"
_ERROR_FIELD = "Error Message"
_SERIES_FIELD = "Time Series (1min)"
_PRICE_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
}
_VOLUME_FIELD = "5. volume"

BAR_VALUE_COLUMNS = [*_PRICE_FIELDS, "volume"]


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``status``, the ``newest`` bar cast to storage types, and all ``bars`` as strings.

    The status is the first match among ``http_error``, ``malformed``, ``rate_limited``,
    ``api_error``, ``no_data`` and ``bad_candle``, otherwise ``ok``. ``newest`` is the bar with the
    greatest key; there is no fallback to an older bar if it is invalid.
    """
    return _parse_and_classify(responses, _PRICE_FIELDS)


def classify_responses_without_bars(responses: DataFrame) -> DataFrame:
    """Classify like :func:`classify_responses`, but drop ``bars`` and parse only closes and volumes."""
    return _parse_and_classify(
        responses, {"close_price": _PRICE_FIELDS["close_price"]}
    ).drop("bars")


def _parse_and_classify(
    responses: DataFrame, price_fields: Mapping[str, str]
) -> DataFrame:
    is_http_error = coalesce(col("http_status").between(400, 599), lit(True))
    parsed = _with_parsed_body(
        responses.withColumn("body", when(~is_http_error, col("body"))), price_fields
    )
    payload, latest = col("_reply"), col("newest")
    keyed = parsed.withColumn("bars", payload[_SERIES_FIELD]).withColumn(
        "_key", array_max(map_keys("bars"))
    )
    with_latest = compute_once(
        keyed,
        newest=_parse_bar(col("_key"), try_element_at("bars", "_key"), price_fields),
    )
    status = (
        when(is_http_error, "http_error")
        .when(payload.isNull(), "malformed")
        .when(payload[_NOTE_FIELD].isNotNull(), RATE_LIMITED)
        .when(payload[_ERROR_FIELD].isNotNull(), "api_error")
        .when(col("_key").isNull(), "no_data")
        .when(
            latest["bar_time"].isNull()
            | latest["close_price"].isNull()
            | latest["volume"].isNull(),
            "bad_candle",
        )
        .otherwise(OK)
    )
    return with_latest.withColumn("status", status).drop("_reply", "_key")


def newest_candle_ticks(
    classified: DataFrame, time_zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return one tick per valid response, priced at the close of its latest bar.

    ``event_time``, the published value, is the bar's wall-clock time labelled as UTC without conversion.
    ``converted_time`` is the same wall-clock time converted from ``time_zone`` to UTC.
    """
    return classified.filter(col("status") == OK).select(
        "response_id",
        "symbol",
        col("newest.close_price").alias("price"),
        col("newest.volume").alias("volume"),
        col("newest.bar_time").alias("event_time"),
        local_to_utc("newest.bar_time", time_zone).alias("converted_time"),
        "fetched_at",
    )


def encode_candle_records(classified: DataFrame) -> DataFrame:
    """Encode the latest candles as wire records, with offsets that follow response arrival order."""
    encoded = encode_ticks(newest_candle_ticks(classified), VENDOR_SOURCE)
    records = encoded.withColumnsRenamed(
        {"response_id": "record_offset", "fetched_at": "received_at"}
    )
    return records.select(*RECORD_SCHEMA.names)


def extract_valid_bars(classified: DataFrame) -> DataFrame:
    """Return every bar from ``ok`` responses that has a valid time, close and volume.

    ``is_newest`` flags the published bar, and ``is_complete`` flags bars that also have an open, high and low.
    """
    valid = classified.filter(col("status") == OK)
    keys = map_keys("bars")
    # Deduplicate map keys. Looking up bars by key is quadratic, so only do it in the rare case of duplicates.
    entries = when(
        size(array_distinct(keys)) == size(keys), map_entries("bars")
    ).otherwise(
        transform(
            array_distinct(keys),
            lambda key: struct(key.alias("key"), col("bars")[key].alias("value")),
        )
    )
    exploded = valid.select(
        "response_id",
        "symbol",
        col("newest.bar_time").alias("_newest"),
        inline(entries),
    )
    bars = compute_once(
        exploded, _bar=_parse_bar(col("key"), col("value"), _PRICE_FIELDS)
    )
    return (
        bars.select(
            "response_id",
            "symbol",
            "_bar.*",
            (col("_bar.bar_time") == col("_newest")).alias("is_newest"),
        )
        .dropna(subset=["bar_time", "close_price", "volume"])
        .withColumn(
            "is_complete",
            col("open_price").isNotNull()
            & col("high_price").isNotNull()
            & col("low_price").isNotNull(),
        )
    )


def _with_parsed_body(
    responses: DataFrame, price_fields: Mapping[str, str]
) -> DataFrame:
    """Replace ``body`` with the parsed ``_reply``, which is null unless the body is exactly one JSON object.

    The note and error fields are variants so that a JSON null still counts as present. A body matching the
    expected schema is parsed once; any other is reparsed as variants, so one malformed bar does not drop the rest.
    """
    bar_schema = ", ".join(
        f"`{name}`: string" for name in [*price_fields.values(), _VOLUME_FIELD]
    )
    series_schema = f"map<string, struct<{bar_schema}>>"
    body_schema = f"struct<`{_NOTE_FIELD}`: variant, `{_ERROR_FIELD}`: variant, `{_SERIES_FIELD}`: {series_schema}>"
    parsed = compute_once(
        responses, _typed=_parse_single_json_value(col("body"), body_schema)
    )
    matches_schema = col("_typed._flawed").isNull()
    untyped = _unwrap_single_json_value(
        _parse_single_json_value(
            when(~matches_schema, col("body")), "map<string, variant>"
        )
    )
    fields = col("_fields")
    fallback = struct(
        fields[_NOTE_FIELD].alias(_NOTE_FIELD),
        fields[_ERROR_FIELD].alias(_ERROR_FIELD),
        try_variant_get(fields[_SERIES_FIELD], "$", series_schema).alias(_SERIES_FIELD),
    )
    payload = when(matches_schema, _unwrap_single_json_value(col("_typed"))).when(
        fields.isNotNull(), fallback
    )
    return compute_once(compute_once(parsed, _fields=untyped), _reply=payload).drop(
        "body", "_typed", "_fields"
    )


def _parse_single_json_value(text: Column, schema: str) -> Column:
    """Parse ``text`` as the first of two array items, since Spark ignores trailing text after a top-level value."""
    wrapped = concat(lit('{"items":['), text, lit(",null]}"))
    options = {"columnNameOfCorruptRecord": "_flawed", "allowSingleQuotes": "false"}
    return from_json(wrapped, f"items array<{schema}>, _flawed string", options)


def _unwrap_single_json_value(parsed: Column) -> Column:
    return when(size(parsed["items"]) == 2, get(parsed["items"], 0))


def _parse_bar(key: Column, bar: Column, price_fields: Mapping[str, str]) -> Column:
    """Cast a bar to storage types, rounding prices and truncating volume. Unparseable values become null."""
    return struct(
        parse_bar_time(key).alias("bar_time"),
        *(
            bar[field].try_cast(PRICE).alias(name)
            for name, field in price_fields.items()
        ),
        bar[_VOLUME_FIELD].try_cast("decimal(38,24)").try_cast("int").alias("volume"),
    )
