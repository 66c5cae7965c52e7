"""Approximate monitoring metrics computed with mergeable, bounded-memory sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    make_valid_utf8,
    percentile_approx,
    unhex,
    xxhash64,
)

from tickloom.functions.clock import HOUR, period_start, utc_date
from tickloom.schemas import TICK_SCHEMA


def approx_price_quantiles(ticks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 1st, 50th and 99th price percentiles per symbol and date, within a relative ``rank_error``."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = percentile_approx(
        "price", list(quantiles.values()), math.ceil(2 / rank_error)
    )
    return ticks.groupBy("symbol", utc_date("event_time").alias("trade_date")).agg(
        count("*").alias("tick_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def approx_distinct_ticks(ticks: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct symbol and tick counts per hour and per day with HyperLogLog (0.8% error at 14 bits).

    Daily sketches are unions of the hourly sketches, so the ticks are scanned only once.
    """
    hashes = {
        "distinct_symbols": xxhash64("symbol"),
        "distinct_ticks": xxhash64(*TICK_SCHEMA.names),
    }
    hourly_sketches = ticks.groupBy(
        period_start("event_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("tick_count"),
        *(
            hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in hashes.items()
        ),
    )
    periods = create_map(
        lit("hour"),
        "hour_start",
        lit("day"),
        utc_date("hour_start").cast("timestamp_ntz"),
    )
    return (
        hourly_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes),
        )
    )


def approx_heavy_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the keys with at least ``min_share`` of an hour's keyed records, using a frequent-items sketch.

    The sketch is sized for an error below 10% of ``min_share``, and the reporting threshold is 90% of it.
    As a result, no heavy hitter is missed and no key below 80% of ``min_share`` is reported.
    """
    max_error = min_share / 10
    cutoff = min_share - max_error
    return (
        records.filter(col("record_key").isNotNull())
        .groupBy(period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("hour_records"),
            _frequent_items(F.hex("record_key"), cutoff, max_error).alias("top"),
        )
        .select("hour_start", "hour_records", inline("top"))
        .filter(col("count") >= col("hour_records") * cutoff)
        .select(
            "hour_start",
            make_valid_utf8(unhex("item").cast("string")).alias("record_key"),
            "hour_records",
            col("count").alias("estimated_records"),
        )
    )


def _frequent_items(item: Column, cutoff: float, max_error: float) -> Column:
    """Build an approximate top-k aggregate. With ``m`` counters, the error is at most ``3.5 / m`` of all items."""
    top_k = math.ceil(1 / (cutoff - max_error))
    num_counters = math.ceil(3.5 / max_error)
    return call_function("approx_top_k", item, lit(top_k), lit(num_counters))
