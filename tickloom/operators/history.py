"""Batch point-in-time history queries against the metrics log.

Joining requests to their symbol's revisions would be quadratic for a hot symbol. Instead, a large symbol's revisions
are range-partitioned into *pages* by the result sort key. Each request is routed only to the pages that contribute to
its result, and each page selects its rows by rank. The cost is proportional to input plus output size, for any limit.
"""

from collections import defaultdict
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    upper,
)
from pyspark.sql.types import StructType

from tickloom.operators.serving import DEFAULT_HISTORY_ROWS
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.slices import SLICE_COLUMN, Slices
from tickloom.plans.sweeps import Batches, group_batches, map_sorted_groups
from tickloom.plans.workers import ship_library
from tickloom.schemas import INT, LONG, PRICE, STRING, TIMESTAMP_NTZ, build_schema

_ROWS_PER_OUTPUT_BATCH = 100_000
_PAGE_KEY = ["symbol", "page"]
_REVISION_SCHEMA = build_schema(
    metric_id=LONG, window_end=TIMESTAMP_NTZ, avg_price=PRICE, tick_count=LONG
)
# One row per request and page; ``before`` is the number of result rows that come from newer pages.
_PAGE_LOOKUP_SCHEMA = build_schema(
    request_id=LONG,
    symbol=STRING,
    row_limit=INT,
    time=TIMESTAMP_NTZ,
    page=INT,
    before=LONG,
)
_RESPONSE_SCHEMA = build_schema(
    build_schema(request_id=LONG, row_no=INT), _REVISION_SCHEMA
)


def answer_history_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest ``row_limit`` revisions of each request's symbol as of its ``requested_at``.

    Rows that share a ``request_id`` are treated as a single request.
    """
    limit = coalesce("row_limit", lit(DEFAULT_HISTORY_ROWS))
    valid_requests = requests.filter(limit > 0).select(
        "request_id", upper("symbol"), limit, "requested_at", lit(0), lit(0).cast(LONG)
    )
    lookups = checkpoint_frame(
        valid_requests.toDF(*_PAGE_LOOKUP_SCHEMA.names).distinct()
    )
    revisions = log.filter(col("created_at").isNotNull()).withColumnsRenamed(
        {"id": "metric_id", "created_at": "time"}
    )
    revisions = revisions.select("symbol", "time", *_REVISION_SCHEMA.names)

    slices = Slices(revisions, ["symbol"], ["window_end", "metric_id"])
    paged_revisions = slices.assign(revisions).withColumnRenamed(SLICE_COLUMN, "page")
    if slices.any_cut:
        lookups = _expand_to_page_lookups(
            lookups, paged_revisions.filter(col("page").isNotNull())
        )
    return _run_page_lookups(
        lookups,
        paged_revisions.fillna({"page": 0}),
        _answer_page_lookups,
        _RESPONSE_SCHEMA,
    )


def _expand_to_page_lookups(
    requests: DataFrame, paged_revisions: DataFrame
) -> DataFrame:
    """Expand each request for a multi-page symbol into one lookup per page that contributes to its result."""
    spark = requests.sparkSession
    ship_library(spark)
    time_index = _build_page_time_index(paged_revisions)
    route = partial(_route_requests, spark.sparkContext.broadcast(time_index))
    is_paged = col("symbol").isin(list(time_index))
    routed = checkpoint_frame(
        requests.filter(is_paged)
        .sortWithinPartitions("symbol", "time")
        .mapInArrow(route, _PAGE_LOOKUP_SCHEMA)
    )
    newest_page_first = Window.partitionBy("request_id").orderBy(desc("page"))
    lookups = (
        _run_page_lookups(
            routed,
            paged_revisions,
            _append_visible_counts,
            build_schema(_PAGE_LOOKUP_SCHEMA, visible=LONG),
        )
        .withColumn("before", F.sum("visible").over(newest_page_first) - col("visible"))
        .filter(col("before") < col("row_limit"))
    )
    return checkpoint_frame(
        lookups.drop("visible").unionByName(requests.filter(~is_paged))
    )


def _build_page_time_index(
    paged_revisions: DataFrame,
) -> dict[str, list[tuple[int, np.ndarray]]]:
    """Map each symbol to its pages, newest first, with the write times of each page's 1st, 2nd, 4th, ... row.

    :class:`Slices` bounds the number of pages, and therefore the size of the index.
    """
    row_number = F.row_number().over(Window.partitionBy(*_PAGE_KEY).orderBy("time"))
    index_rows = paged_revisions.withColumn("place", row_number).filter(
        bit_count("place") == 1
    )
    pages = (
        index_rows.groupBy(*_PAGE_KEY).agg(sort_array(collect_list("time"))).toArrow()
    )
    time_index = defaultdict(list)
    for symbol, page, times in zip(
        *pages.sort_by([("page", "descending")]).columns, strict=True
    ):
        time_index[symbol.as_py()].append((page.as_py(), times.values.to_numpy()))
    return dict(time_index)


def _route_requests(milestones: Broadcast, batches: Batches) -> Batches:
    """Route time-sorted requests to pages with visible rows until their row limits are guaranteed to be met.

    The page time index (``milestones``) gives a lower bound of at least half of a page's visible row count,
    so few unnecessary lookups are emitted.
    """
    for (symbol,), group in group_batches(batches, ["symbol"]):
        for requests in group:
            indices = np.arange(len(requests))
            times = requests["time"].to_numpy()
            remaining = requests["row_limit"].to_numpy().astype(np.int64)
            for page, write_times in milestones.value[symbol]:
                if (start := np.searchsorted(times, write_times[0])) < len(indices):
                    pages = np.full(len(indices) - start, page, np.int32)
                    yield requests.take(indices[start:]).set_column(
                        _PAGE_LOOKUP_SCHEMA.names.index("page"), "page", pa.array(pages)
                    )
                    remaining[start:] -= (
                        1 << np.searchsorted(write_times, times[start:], "right") - 1
                    )
                    indices = indices[remaining > 0]
                    times = times[remaining > 0]
                    remaining = remaining[remaining > 0]


def _run_page_lookups(
    visits: DataFrame,
    paged_revisions: DataFrame,
    lookup_fn: Callable[[pa.RecordBatch, pa.RecordBatch], Batches],
    schema: StructType,
) -> DataFrame:
    """Call ``lookup_fn`` with a page's revisions, in write order, and each batch of its lookups (``visits``).

    To mitigate skew, a hot page is replicated and its lookups are split across the replicas.
    """
    lookup_slices = Slices(visits, _PAGE_KEY, ["request_id"])
    visits = lookup_slices.assign(visits)
    if lookup_slices.any_cut:
        replicas = (
            visits.filter(col(SLICE_COLUMN).isNotNull())
            .select(*_PAGE_KEY, SLICE_COLUMN)
            .distinct()
        )
        paged_revisions = paged_revisions.join(broadcast(replicas), _PAGE_KEY, "left")

    def process_page(_key: tuple, batches: Batches) -> Batches:
        revisions = None
        for (is_lookup,), group in group_batches(batches, ["is_visit"]):
            if not is_lookup:
                revisions = pa.concat_batches(list(group))
            elif revisions is not None:
                yield from (
                    result
                    for batch in group
                    for result in lookup_fn(
                        revisions, batch.select(_PAGE_LOOKUP_SCHEMA.names)
                    )
                )

    rows = paged_revisions.unionByName(visits, allowMissingColumns=True).withColumn(
        "is_visit", col("request_id").isNotNull()
    )
    return map_sorted_groups(
        rows, [*_PAGE_KEY, SLICE_COLUMN], ["is_visit", "time"], process_page, schema
    )


def _count_visible_revisions(
    revisions: pa.RecordBatch, visits: pa.RecordBatch
) -> np.ndarray:
    return np.searchsorted(
        revisions["time"].to_numpy(), visits["time"].to_numpy(), "right"
    )


def _append_visible_counts(
    revisions: pa.RecordBatch, visits: pa.RecordBatch
) -> Batches:
    yield visits.append_column(
        "visible", pa.array(_count_visible_revisions(revisions, visits))
    )


def _answer_page_lookups(revisions: pa.RecordBatch, visits: pa.RecordBatch) -> Batches:
    newest_first = np.lexsort(
        (revisions["metric_id"].to_numpy(), revisions["window_end"].to_numpy())
    )[::-1]
    ranks = np.argsort(newest_first)
    visible_counts = _count_visible_revisions(revisions, visits)
    row_offsets = visits["before"].to_numpy()
    sizes = np.minimum(visible_counts, visits["row_limit"].to_numpy() - row_offsets)
    ends = sizes.cumsum()
    batch_size = max(_ROWS_PER_OUTPUT_BATCH, len(ranks))
    for start in range(0, ends[-1], batch_size):
        output_idx = np.arange(start, min(start + batch_size, ends[-1]))
        lookup_idx = np.searchsorted(ends, output_idx, "right")
        positions = output_idx - (ends - sizes)[lookup_idx]
        selected = revisions.select(_REVISION_SCHEMA.names).take(
            newest_first[nth_smallest(ranks, visible_counts[lookup_idx], positions)]
        )
        row_numbers = (row_offsets[lookup_idx] + positions + 1).astype(np.int32)
        yield pa.record_batch(
            [visits["request_id"].take(lookup_idx), row_numbers, *selected.columns],
            names=_RESPONSE_SCHEMA.names,
        )


def nth_smallest(
    ranks: np.ndarray, prefix_lengths: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return ``sorted(ranks[:length])[position]`` for each (length, position) pair, where ``ranks`` is a permutation.

    All queries traverse a wavelet matrix together, one bit at a time (Claude and Navarro, SPIRE 2012).
    """
    bounds = np.stack([np.zeros_like(prefix_lengths), prefix_lengths])
    for bit in reversed(range((len(ranks) - 1).bit_length())):
        is_zero = ranks >> bit & 1 == 0
        zero_counts = np.concatenate([[0], is_zero.cumsum()])
        zero_bounds = zero_counts[bounds]
        in_ones = positions >= zero_bounds[1] - zero_bounds[0]
        positions = positions - in_ones * (zero_bounds[1] - zero_bounds[0])
        bounds = np.where(in_ones, zero_counts[-1] + bounds - zero_bounds, zero_bounds)
        ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])
    return ranks[bounds[0]]
