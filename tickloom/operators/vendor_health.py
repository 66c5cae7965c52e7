"""Vendor candle history, outages, polling coverage and reconciliation against the tick feed.

All functions build on the output of :func:`tickloom.operators.candles.classify_responses`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions.clock import (
    EXCHANGE_ZONE,
    MINUTE,
    local_to_utc,
    period_start,
    utc_date,
)
from tickloom.operators.candles import (
    BAR_VALUE_COLUMNS,
    OK,
    RATE_LIMITED,
    extract_valid_bars,
)
from tickloom.plans.lookups import look_up
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.slices import Fold, Slices, Span

BAR_KEY = ["symbol", "bar_time"]


def extract_bar_observations(responses: DataFrame) -> DataFrame:
    """Return one row for each complete bar in each valid response."""
    return (
        extract_valid_bars(responses)
        .filter("is_complete")
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS, "response_id")
    )


def candle_history(observations: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with its observation count (``sightings``) and ``revised`` flag."""
    return merge_candles(
        observations.withColumns({"sightings": lit(1), "revised": lit(False)})
    )


def merge_candles(candles: DataFrame) -> DataFrame:
    """Merge candles from disjoint response sets into one row per bar. The merge is commutative and associative."""
    values_differ = reduce(
        or_, (F.min(name) != F.max(name) for name in BAR_VALUE_COLUMNS)
    )
    return candles.groupBy(*BAR_KEY).agg(
        *(max_by(name, "response_id").alias(name) for name in BAR_VALUE_COLUMNS),
        F.max("response_id").alias("response_id"),
        F.sum("sightings").alias("sightings"),
        (F.max("revised") | values_differ).alias("revised"),
    )


def vendor_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive failed responses per symbol, with their initial status and recovery time."""
    order_by = ["fetched_at", "response_id"]
    polls = checkpoint_frame(responses.select("symbol", *order_by, "status"))
    is_failure = col("status") != OK
    first_failure = F.min(when(is_failure, struct(*order_by, "status")))
    # Gaps and islands: an outage's failures and the success that ends it share the same count of prior successes.
    return (
        Slices(polls, ["symbol"], order_by)
        .running(polls, good_before=Fold(F.sum, when(~is_failure, 1), Span.BEFORE))
        .groupBy("symbol", "good_before")
        .agg(
            first_failure["response_id"].alias("first_response_id"),
            first_failure["fetched_at"].alias("started_at"),
            first_failure["status"].alias("first_status"),
            count_if(is_failure).alias("failures"),
            count_if(col("status") == RATE_LIMITED).alias("rate_limited"),
            F.max(when(~is_failure, col("fetched_at"))).alias("recovered_at"),
        )
        .filter(col("failures") > 0)
        .select(
            "first_response_id",
            "symbol",
            "started_at",
            "first_status",
            "failures",
            "rate_limited",
            "recovered_at",
        )
    )


def candle_poll_coverage(responses: DataFrame) -> DataFrame:
    """Report, per symbol and date, the candles duplicated or missed by publishing only each poll's newest bar."""
    is_newest = col("is_newest")
    volume = col("volume")
    response_id = col("response_id")
    candles = (
        extract_valid_bars(responses)
        .filter(is_newest | col("is_complete"))
        .groupBy(*BAR_KEY)
        .agg(
            count_if(is_newest).alias("sent"),
            (
                F.sum(when(is_newest, volume))
                - max_by(volume, when(is_newest, response_id))
            ).alias("repeated"),
            max_by(volume, response_id).alias("volume"),
        )
    )
    is_missed = col("sent") == 0
    return candles.groupBy("symbol", utc_date("bar_time").alias("trade_date")).agg(
        F.sum("sent").alias("published_ticks"),
        count_if(~is_missed).alias("published_candles"),
        _sum_or_zero(col("repeated")).alias("repeated_volume"),
        count_if(is_missed).alias("missed_candles"),
        _sum_or_zero(when(is_missed, volume)).alias("missed_volume"),
    )


def candle_tick_reconciliation(
    candles: DataFrame, ticks: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Count matched and unmatched minutes, and ticks outside their candle's price range, per symbol and date."""
    join_keys = ["symbol", "minute"]
    price_ranges = checkpoint_frame(
        candles.withColumn("utc_time", local_to_utc("bar_time", zone))
        .groupBy("symbol", period_start("utc_time", MINUTE).alias("minute"))
        .agg(
            *(
                max_by(name, "bar_time").alias(name)
                for name in ("low_price", "high_price")
            )
        )
    )
    trades = ticks.select(
        "id", "symbol", period_start("event_time", MINUTE).alias("minute"), "price"
    )
    is_out_of_range = ~col("price").between(col("low_price"), col("high_price"))
    minute_stats = (
        look_up(trades, price_ranges, join_keys, "left", spread_by="id")
        .unionByName(price_ranges, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            (count("low_price") > 0).alias("has_candle"),
            count("price").alias("ticks"),
            count_if(is_out_of_range).alias("outside"),
        )
    )
    has_candle = col("has_candle")
    has_ticks = col("ticks") > 0
    return minute_stats.groupBy("symbol", utc_date("minute").alias("trade_date")).agg(
        count_if(has_candle & has_ticks).alias("matched_minutes"),
        count_if(~has_ticks).alias("candle_only_minutes"),
        count_if(~has_candle).alias("tick_only_minutes"),
        _sum_or_zero(when(has_candle, col("ticks"))).alias("ticks_checked"),
        F.sum("outside").alias("ticks_outside"),
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
