"""Check history requests against a brute-force reference, using a skewed symbol that spans many pages."""

import random

import numpy as np
import pytest

from tests.builders import parse_time, make_df, values
from tickloom.functions.clock import MINUTE
from tickloom.operators.history import answer_history_requests, nth_smallest
from tickloom.schemas import TABLE_SCHEMAS


def test_nth_smallest_matches_sorting_for_every_prefix():
    ranks = np.random.default_rng(0).permutation(37)
    prefix_lengths, positions = np.tril_indices(38, -1)
    assert nth_smallest(ranks, prefix_lengths, positions).tolist() == [
        sorted(ranks[:n])[k] for n, k in zip(prefix_lengths, positions)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_paged_history_matches_brute_force_with_late_writes_and_request_bursts(spark):
    rng, start = random.Random(0), parse_time("10:00")
    revisions = []
    for metric_id in range(900):
        window_end = start + rng.randrange(300) * MINUTE
        created_at = rng.choice(
            [window_end, window_end + MINUTE, window_end + 200 * MINUTE, start, None]
        )
        revisions.append(
            (
                metric_id,
                rng.choice("AAAAAAAAAB"),
                window_end - MINUTE,
                window_end,
                1,
                1,
                1,
                1,
                1,
                created_at,
            )
        )
    request_rows = [
        (
            request_id,
            rng.choice("aAbC"),
            rng.choice([1, 7, 100, 2**31 - 1]),
            start + minute * MINUTE,
        )
        for request_id, minute in enumerate([*range(-1, 520, 3), *[250] * 200])
    ]
    newest_first = sorted(revisions, key=lambda row: (row[3], row[0]), reverse=True)
    expected = []
    for request_id, symbol, limit, requested_at in request_rows:
        visible_ids = [
            row[0]
            for row in newest_first
            if row[1] == symbol.upper() and row[-1] and row[-1] <= requested_at
        ]
        expected += [
            (request_id, row_no, metric_id)
            for row_no, metric_id in enumerate(visible_ids[:limit], 1)
        ]

    requests_df = make_df(spark, TABLE_SCHEMAS["history_requests"], request_rows)
    metrics_df = make_df(spark, TABLE_SCHEMAS["stock_metrics"], revisions)
    assert (
        values(
            answer_history_requests(requests_df, metrics_df),
            "request_id",
            "row_no",
            "metric_id",
        )
        == expected
    )
