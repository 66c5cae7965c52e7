"""A small synthetic market dataset covering the edge cases the schemas allow.

The data is skewed towards one symbol, and a third of all ticks are duplicates of a single tick. Timestamps tie,
cross midnight and fall in New York's DST gap. Ids span 64 bits, and prices and volumes reach their type limits.
"""

import json
import random
from datetime import datetime, timedelta

from tests.builders import make_bar, make_message, make_response_body, write_tables
from tickloom.plans.lookups import MAX_BROADCAST_SETTING
from tickloom.plans.slices import MIN_ROWS_SETTING

# Force the large-data code paths on small inputs: sliced groups, small Arrow batches and no broadcast joins.
LARGE_DATA_CONF = {
    MIN_ROWS_SETTING: "12",
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}
# A session time zone with a DST gap from 02:00 to 03:00 on 9 March 2025.
NEW_YORK_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}

SKEWED_SYMBOL = "VORLAN"
SYMBOLS = [SKEWED_SYMBOL] * 6 + [
    "KELDRO",
    "KELDRO",
    "YORBEL.B",
    "vorlan",
    " VORLAN",
    "",
    "ÉCLAT",
    "\U0001f600",
    "Ａ",
]
START_TIMES = [
    datetime(2025, 3, 7, 23, 45),
    datetime(2025, 3, 9, 2, 20),
    datetime(2025, 3, 10, 13, 50),
]
EDGE_CASE_PRICES = [0, -1.5, 0.0001, 99999999.9999]
EDGE_CASE_VOLUMES = [0, -7, 2**31 - 1]
EDGE_CASE_WATCHLISTS = [
    None,
    "",
    " ,\t,",
    ",".join([*SYMBOLS, *(f"{letter}{n}" for letter in "AMW" for n in range(31))]),
]


def write_edge_case_tables(data_dir: str) -> None:
    rng = random.Random(7)
    write_tables(
        data_dir,
        stock_ticks=_with_ids(
            rng,
            [(*tick, _random_write_time(rng, tick[3])) for tick in _ticks(rng, 1500)],
        ),
        stock_metrics=_with_ids(
            rng, _with_duplicates(rng, [_random_revision(rng) for _ in range(400)])
        ),
        stock_anomalies=_with_ids(
            rng, _with_duplicates(rng, [_random_alert(rng) for _ in range(80)])
        ),
        tick_records=_with_ids(rng, _random_records(rng, 400)),
        candle_responses=_with_ids(
            rng, _with_duplicates(rng, [_random_response(rng) for _ in range(150)])
        ),
        watchlists=_with_ids(
            rng,
            [
                (text,)
                for text in EDGE_CASE_WATCHLISTS
                + [_random_watchlist(rng) for _ in range(300)]
            ],
        ),
        history_requests=2 * _with_ids(rng, [_random_request(rng) for _ in range(120)]),
    )


def _with_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    ids = sorted(rng.randrange(-(2**62), 2**62) for _ in rows)
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicate_row = next(row for row in rows if row[0] == SKEWED_SYMBOL)
    return rng.sample(
        rows + [duplicate_row] * (len(rows) // 2), k=len(rows) + len(rows) // 2
    )


def _time(rng: random.Random) -> datetime:
    seconds = rng.choice([0, 0, 30, 59.999999, rng.uniform(0, 60)])
    return rng.choice(START_TIMES) + timedelta(
        minutes=rng.randrange(30), seconds=seconds
    )


def _random_minute(rng: random.Random) -> datetime:
    return _time(rng).replace(second=0, microsecond=0)


def _random_write_time(rng: random.Random, event_time: datetime) -> datetime | None:
    return (
        None
        if rng.random() < 0.05
        else event_time + timedelta(seconds=rng.choice([-1, 0, 2, 2, 45.5, 900]))
    )


def _random_price(rng: random.Random) -> float:
    if rng.random() < 0.02:
        return rng.choice(EDGE_CASE_PRICES)
    return rng.choice([100, 100, 100, 97, 103, round(rng.gauss(100, 3), 4)])


def _ticks(rng: random.Random, count: int) -> list[tuple]:
    def random_volume() -> int:
        return (
            rng.choice(EDGE_CASE_VOLUMES)
            if rng.random() < 0.05
            else rng.randrange(1, 500)
        )

    base_ticks = [
        (rng.choice(SYMBOLS), _random_price(rng), random_volume(), _time(rng))
        for _ in range(count)
    ]
    return _with_duplicates(rng, base_ticks)


def _random_revision(rng: random.Random) -> tuple:
    start, (min_price, avg_price, max_price) = _random_minute(rng), sorted(
        _random_price(rng) for _ in range(3)
    )
    end = start + timedelta(minutes=1)
    counts = (rng.randrange(-5, 900), rng.randrange(4))
    return (
        rng.choice(SYMBOLS),
        start,
        end,
        avg_price,
        min_price,
        max_price,
        *counts,
        _random_write_time(rng, end),
    )


def _random_alert(rng: random.Random) -> tuple:
    return (
        rng.choice(SYMBOLS),
        110,
        100,
        rng.choice([0.03, 0.1, 9999.9999]),
        _random_minute(rng),
        None,
    )


def _random_records(rng: random.Random, count: int) -> list[tuple]:
    """Generate tick records in approximate event-time order, in three batches. Some are deliberately malformed."""
    arrival_order = sorted(
        _ticks(rng, count),
        key=lambda tick: tick[3] + timedelta(minutes=rng.expovariate(0.3)),
    )
    rows = []
    for i, tick in enumerate(arrival_order):
        valid = make_message(*tick)
        malformed = [
            None,
            b"",
            b"\xff\xfe",
            b"[1]",
            valid[:-9],
            valid.replace(b"price", b"Price"),
        ]
        extended = [
            valid[:-1] + extra
            for extra in (
                b', "source": "a"}',
                b', "source": 5}',
                b', "venue": {"x": 1}}',
            )
        ]
        value = rng.choice(malformed + extended) if rng.random() < 0.2 else valid
        key = rng.choice([tick[0].encode()] * 8 + [None, b"\xff"])
        rows.append(
            (
                key,
                value,
                datetime(2025, 3, 9, 1) + timedelta(hours=3 * i / len(arrival_order)),
            )
        )
    return rows


def _random_response(rng: random.Random) -> tuple:
    """Generate a vendor response containing either an error or bars in New York time, some of them malformed."""
    fetched_at = _time(rng)
    latest_bar_time = fetched_at.replace(second=0, microsecond=0) - timedelta(
        hours=4 if fetched_at.day == 10 else 5
    )
    bars = {
        latest_bar_time - timedelta(minutes=lag): _random_bar(rng)
        for lag in rng.sample(range(5), 3)
    }
    error_bodies = [
        None,
        "<html>",
        "{}",
        json.dumps({"Note": None}),
        json.dumps({"Error Message": "no such symbol"}),
    ]
    body = rng.choice(error_bodies) if rng.random() < 0.25 else make_response_body(bars)
    return rng.choice(SYMBOLS), rng.choice([200] * 12 + [None, 503]), body, fetched_at


def _random_bar(rng: random.Random) -> dict:
    high = rng.choice(["104"] * 9 + ["n/a"])
    return make_bar(
        rng.choice([_random_price(rng)] * 15 + ["n/a"]),
        rng.choice([10, 250, "12.9"]),
        high=high,
    )


def _random_watchlist(rng: random.Random) -> str:
    return ",".join(
        rng.choices([*SYMBOLS, "keldro\t", "éclat", "NOSUCH"], k=rng.randrange(1, 7))
    )


def _random_request(rng: random.Random) -> tuple:
    return (
        rng.choice([*SYMBOLS, "nosuch"]),
        rng.choice([None, -1, 0, 1, 7, 500, 2**31 - 1]),
        _time(rng),
    )
