"""Tests for vendor response classification and bar parsing. All bodies are synthetic, some deliberately invalid."""

import json

from tests.builders import (
    TIME_SERIES_KEY,
    parse_time,
    make_bar,
    to_decimal,
    make_df,
    make_response_body,
    responses,
    values,
)
from tickloom.operators import candles
from tickloom.schemas import RESPONSE_SCHEMA
from tickloom.sources.tables import read_responses

VALID_BODY = make_response_body({"09:31": make_bar(10)})


def body_with_fields(**fields) -> str:
    return json.dumps(json.loads(VALID_BODY) | fields)


STATUS_CASES = [
    (200, VALID_BODY, "ok"),
    (304, f"  {VALID_BODY}\n", "ok"),
    (200, body_with_fields(note="keys match exactly", Meta={"Note": "nested"}), "ok"),
    (200, make_response_body({"09:31": {"4. close": 10.5, "5. volume": 7}}), "ok"),
    (
        200,
        make_response_body(
            {"09:30": "not a bar", "09:31": make_bar(10), "09:29": None}
        ),
        "ok",
    ),
    (
        200,
        make_response_body({"09:31": make_bar("99999999.99994", "2147483647.9")}),
        "ok",
    ),
    (None, VALID_BODY, "http_error"),
    (400, VALID_BODY, "http_error"),
    (599, None, "http_error"),
    (200, None, "malformed"),
    (200, "", "malformed"),
    (200, "null", "malformed"),
    (200, "<html>", "malformed"),
    (200, VALID_BODY[:-1], "malformed"),
    (200, f"{VALID_BODY} trailing", "malformed"),
    (200, f"{VALID_BODY},{VALID_BODY}", "malformed"),
    (200, f"[{VALID_BODY}]", "malformed"),
    (200, body_with_fields(Note=None), "rate_limited"),
    (200, json.dumps({"Error Message": "x", "Note": "slow down"}), "rate_limited"),
    (200, json.dumps({"Error Message": None, TIME_SERIES_KEY: []}), "api_error"),
    (200, "{}", "no_data"),
    (200, json.dumps({TIME_SERIES_KEY: {}}), "no_data"),
    (200, json.dumps({TIME_SERIES_KEY: None}), "no_data"),
    (200, json.dumps({TIME_SERIES_KEY: "later"}), "no_data"),
    (200, json.dumps({TIME_SERIES_KEY: [make_bar(10)]}), "no_data"),
    (
        200,
        make_response_body({"09:30": make_bar(10), "09:31": make_bar("n/a")}),
        "bad_candle",
    ),
    (200, make_response_body({"09:30": make_bar(10), "09:31": None}), "bad_candle"),
    (200, make_response_body({"09:31": make_bar("NaN")}), "bad_candle"),
    (200, make_response_body({"09:31": make_bar("99999999.99995")}), "bad_candle"),
    (200, make_response_body({"09:31": make_bar(10, "2147483648")}), "bad_candle"),
    (200, make_response_body({"09:31": make_bar(10, None)}), "bad_candle"),
    (
        200,
        json.dumps({TIME_SERIES_KEY: {"2025-02-30 09:31:00": make_bar(10)}}),
        "bad_candle",
    ),
    (
        200,
        json.dumps(
            {
                TIME_SERIES_KEY: {
                    "2025-03-05 09:31:00": make_bar(10),
                    "latest": make_bar(10),
                }
            }
        ),
        "bad_candle",
    ),
]


def test_assigns_first_matching_status_to_each_response(spark):
    responses_df = make_df(
        spark,
        RESPONSE_SCHEMA,
        [
            (i, "A", code, body, "15:00")
            for i, (code, body, _) in enumerate(STATUS_CASES)
        ],
    )
    actual = values(candles.classify_responses(responses_df), "response_id", "status")
    assert [
        (*STATUS_CASES[response_id][:2], status) for response_id, status in actual
    ] == STATUS_CASES


def test_extracts_latest_bar_as_tick_regardless_of_order(spark):
    body = make_response_body(
        {
            "09:30": make_bar(189.5, 800),
            "09:31": make_bar("190.12346", "1200.9"),
            "09:29": make_bar("n/a"),
        }
    )
    negative_volume_body = make_response_body({"09:31": make_bar(1, "-3.9")})
    ticks_df = candles.newest_candle_ticks(
        candles.classify_responses(
            responses(spark, ("A", body), ("B", negative_volume_body))
        )
    )
    assert values(
        ticks_df, "symbol", "price", "volume", "event_time", "converted_time"
    ) == [
        ("A", to_decimal("190.1235"), 1200, parse_time("09:31"), parse_time("14:31")),
        ("B", to_decimal(1), -3, parse_time("09:31"), parse_time("14:31")),
    ]


def test_nonexistent_or_ambiguous_local_time_uses_offset_before_dst_transition(spark):
    local_to_utc = {
        "2025-03-09T02:30": "2025-03-09T07:30",
        "2025-03-10T09:30": "2025-03-10T13:30",
        "2025-11-02T01:30": "2025-11-02T05:30",
    }
    responses_df = responses(
        spark,
        *(("A", make_response_body({local: make_bar(1)})) for local in local_to_utc),
    )
    ticks_df = candles.newest_candle_ticks(candles.classify_responses(responses_df))
    assert values(ticks_df, "event_time", "converted_time") == [
        (parse_time(local), parse_time(utc)) for local, utc in local_to_utc.items()
    ]


def test_skips_unparseable_older_bars(spark):
    body = make_response_body(
        {
            "09:28": make_bar(1),
            "09:29": make_bar("n/a"),
            "09:30": make_bar(2, high="?"),
            "09:31": make_bar(3),
        }
    )
    bars_df = candles.extract_valid_bars(
        candles.classify_responses(responses(spark, ("A", body)))
    )
    assert values(bars_df, "bar_time", "is_complete", "is_newest") == [
        (parse_time("09:28"), True, False),
        (parse_time("09:30"), False, False),
        (parse_time("09:31"), True, True),
    ]


def test_reads_responses_from_json_lines(spark, tmp_path):
    record = {
        "response_id": 1,
        "symbol": "A",
        "http_status": 200,
        "body": VALID_BODY,
        "fetched_at": "2025-03-05T15:00:00",
    }
    lines = map(json.dumps, [record, record | {"response_id": 2, "body": "<"}])
    (tmp_path / "landed.json").write_text("\n".join(lines))
    classified_df = candles.classify_responses(read_responses(spark, tmp_path, "json"))
    assert values(classified_df, "response_id", "status", "fetched_at") == [
        (1, "ok", parse_time("15:00")),
        (2, "malformed", parse_time("15:00")),
    ]
