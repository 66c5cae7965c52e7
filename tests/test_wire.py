"""Tests for decoding, validating and encoding wire records. Messages are synthetic, some deliberately invalid."""

import json
import math

import pytest

from tests.builders import parse_time, to_decimal, make_records, ticks, values
from tickloom.operators import wire
from tickloom.operators.topic_health import topic_source_audit
from tickloom.schemas import TICK_SCHEMA


def make_raw_message(**overrides: str | None) -> bytes:
    """Build a message, overriding default fields with raw JSON text. Pass ``None`` to omit a field."""
    defaults = {
        "symbol": '"A"',
        "price": "1.5",
        "volume": "10",
        "event_time": '"2025-03-05T14:30:05+00:00"',
    }
    fields = {
        name: text for name, text in (defaults | overrides).items() if text is not None
    }
    return (
        "{" + ", ".join(f'"{name}": {text}' for name, text in fields.items()) + "}"
    ).encode()


VALIDATION_CASES = [
    (make_raw_message(), "accepted"),
    (make_raw_message(symbol='""', price="-0.0", volume="-3"), "accepted"),
    (make_raw_message(price="99999999.99994", volume="2147483647"), "accepted"),
    (
        make_raw_message(price="1e2", venue='{"price": "x", "legs": [1, null]}'),
        "accepted",
    ),
    (None, "malformed"),
    (b"", "malformed"),
    (b"   ", "malformed"),
    (b"null", "malformed"),
    (b"42", "malformed"),
    (b"[" + make_raw_message() + b"]", "malformed"),
    (make_raw_message()[:-1], "malformed"),
    (make_raw_message(volume="2.5")[:-8], "malformed"),
    (make_raw_message().replace(b'"A"', b'"\xff"'), "malformed"),
    (b"{}", "bad_symbol"),
    (make_raw_message(symbol="null", price=None), "bad_symbol"),
    (make_raw_message(symbol=None, Symbol='"A"'), "bad_symbol"),
    (make_raw_message(price='"1.5"'), "bad_price"),
    (make_raw_message(price="NaN"), "bad_price"),
    (make_raw_message(price="1e999"), "bad_price"),
    (make_raw_message(price="true"), "bad_price"),
    (make_raw_message(price="-99999999.99995", volume=None), "bad_price"),
    (make_raw_message(volume="2.5"), "bad_volume"),
    (make_raw_message(volume="2.0"), "bad_volume"),
    (make_raw_message(volume='"10"'), "bad_volume"),
    (make_raw_message(volume="2147483648"), "bad_volume"),
    (make_raw_message(volume="[10]"), "bad_volume"),
    (make_raw_message(event_time='"nope"'), "bad_time"),
    (make_raw_message(event_time='"2025-02-30T10:00:00Z"'), "bad_time"),
    (make_raw_message(event_time='"now"'), "bad_time"),
    (make_raw_message(event_time='"9999-12-31T23:59:59-05:00"'), "bad_time"),
    (make_raw_message(event_time="1741185005"), "bad_time"),
    (make_raw_message(event_time="2025"), "bad_time"),
]


def test_validation_assigns_first_matching_verdict(spark):
    validated_df = wire.validate_records(
        make_records(spark, *(value for value, _ in VALIDATION_CASES))
    )
    actual = [
        (VALIDATION_CASES[offset][0], verdict)
        for offset, verdict in values(validated_df, "record_offset", "verdict")
    ]
    assert actual == VALIDATION_CASES


def test_rejected_records_preserve_raw_bytes(spark):
    validated_df = wire.validate_records(
        make_records(spark, make_raw_message(), b"\xff\x00broken")
    )
    assert values(wire.accepted_ticks(validated_df), "record_offset") == [0]
    assert values(
        wire.rejected_records(validated_df), "record_key", "record_value"
    ) == [(b"key", b"\xff\x00broken")]


def test_invalid_field_decodes_to_null_without_affecting_others(spark):
    decoded_df = wire.decode_ticks(
        make_records(
            spark,
            make_raw_message(price='{"bid": 1}'),
            make_raw_message(volume="3000000000"),
        )
    )
    assert values(decoded_df, "record_offset", *TICK_SCHEMA.names) == [
        (0, "A", None, 10, parse_time("14:30:05")),
        (1, "A", 1.5, None, parse_time("14:30:05")),
    ]


def test_nan_decodes_as_float_only_when_unquoted(spark):
    decoded_df = wire.decode_ticks(
        make_records(
            spark, make_raw_message(price="NaN"), make_raw_message(price='"NaN"')
        )
    )
    (_, unquoted), (_, quoted) = values(decoded_df, "record_offset", "price")
    assert math.isnan(unquoted) and quoted is None


@pytest.mark.usefixtures("new_york_session")
def test_timestamps_are_converted_to_utc(spark):
    expected_by_input = {
        "2025-03-05T09:30:05-05:00": parse_time("14:30:05"),
        "2025-03-05T20:00:05.25+05:30": parse_time("14:30:05.25"),
        "2025-03-05T14:30:05.123456789Z": parse_time("14:30:05.123456"),
        "2025-03-09T02:30:00": parse_time("2025-03-09T02:30"),
        "2025-03-09T02:30:00Z": parse_time("2025-03-09T02:30"),
    }
    decoded_df = wire.decode_ticks(
        make_records(
            spark,
            *(make_raw_message(event_time=f'"{text}"') for text in expected_by_input),
        )
    )
    assert values(decoded_df, "record_offset", "event_time") == list(
        enumerate(expected_by_input.values())
    )


def test_stored_prices_round_half_away_from_zero(spark):
    valid_df = wire.valid_ticks(
        make_records(
            spark,
            make_raw_message(price="2.67455"),
            make_raw_message(price="-2.67455"),
            make_raw_message(price="7"),
        )
    )
    assert values(valid_df, "price") == [
        to_decimal("-2.6746"),
        to_decimal("2.6746"),
        to_decimal(7),
    ]


@pytest.mark.usefixtures("new_york_session")
def test_encoded_timestamps_have_zero_or_six_fractional_digits(spark):
    times = [
        parse_time("14:30:12"),
        parse_time("14:30:12.647"),
        parse_time("2025-03-09T02:30:00.000001"),
        parse_time("1969-12-31T23:59:59.000005"),
    ]
    encoded_df = wire.encode_ticks(
        ticks(spark, *(("A", 1.25, 3, time) for time in times)), source="replay"
    )
    assert [
        json.loads(value) for _, value in values(encoded_df, "id", "record_value")
    ] == [
        {
            "symbol": "A",
            "price": 1.25,
            "volume": 3,
            "event_time": f"{time.isoformat()}+00:00",
            "source": "replay",
        }
        for time in times
    ]


def test_encode_decode_round_trip(spark):
    symbols = ["", " a ", 'q"uo\\te', "tab\t\n\x00", "ÉCLAT", "\U0001f600", "L" * 5000]
    ticks_df = ticks(
        spark,
        *((symbol, -99999999.9999, -(2**31), "14:30:59.999999") for symbol in symbols),
    )
    encoded_df = wire.encode_ticks(ticks_df)
    assert values(encoded_df, "record_key") == sorted(
        symbol.encode() for symbol in symbols
    )
    decoded_df = wire.valid_ticks(
        make_records(spark, *values(encoded_df, "record_value"))
    )
    assert values(decoded_df, *TICK_SCHEMA.names) == values(
        ticks_df, *TICK_SCHEMA.names
    )


def test_audit_counts_rejected_and_extra_field_records_per_source(spark):
    messages = [
        make_raw_message(source='"desk, east"'),
        make_raw_message(source='"desk, east"', Source="null"),
        make_raw_message(source='"desk, east"', venue='{"a": 1, "a": 2}'),
        make_raw_message(source='"desk, east"', volume=None, venue="1"),
        make_raw_message(source="5"),
        make_raw_message(source="null"),
        make_raw_message(venue="1"),
        make_raw_message(source='"cut off"')[:-1],
    ]
    audit_df = topic_source_audit(make_records(spark, *messages))
    assert values(audit_df, "source", "records", "rejected", "extra_field_records") == [
        ("desk, east", 4, 1, 2),
        ("unknown", 4, 1, 1),
    ]
