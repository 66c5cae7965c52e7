"""Repair rules for rejected wire records. Only unambiguous fixes are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    substring_index,
    try_validate_utf8,
    when,
)

from tickloom.operators.wire import (
    decode_ticks,
    validate_ticks,
    message_fields,
    message_text,
)
from tickloom.plans.barriers import compute_once

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def repair_records(records: DataFrame) -> DataFrame:
    """Decode, repair and validate records, preserving their raw bytes. Every matching rule is applied.

    * A missing symbol is filled from the record key, if the key is valid UTF-8.
    * A price or volume given as a quoted plain decimal is parsed as a number.
    * A fractional volume is truncated toward zero.
    """
    text = message_text()
    decoded = compute_once(
        decode_ticks(records),
        _spelt=message_fields(text),
        _bare=from_json(text, "volume double"),
    )
    price = _extract_plain_number("price")
    volume = _extract_plain_number("volume")
    double_volume = col("_bare.volume")
    # Truncate the string to avoid floating-point rounding; only scientific notation needs the double fallback.
    truncated_volume = when(
        volume.isNotNull(), substring_index(volume, ".", 1).try_cast("int")
    )
    repaired_columns = {
        "symbol": coalesce(
            "symbol", try_validate_utf8(col("record_key").cast("string"))
        ),
        "price": coalesce("price", price.try_cast("double")),
        "volume": truncated_volume.otherwise(double_volume.try_cast("int")),
    }
    return validate_ticks(decoded.withColumns(repaired_columns).drop("_spelt", "_bare"))


def _extract_plain_number(field: str) -> Column:
    raw_value = col("_spelt")[field]
    return when(raw_value.rlike(_PLAIN_NUMBER_PATTERN), raw_value)
