"""Tick-level comparisons: latest quotes, price jumps, and reconciliation of vendor quotes against ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tickloom.functions.clock import MINUTE, period_start
from tickloom.functions.prices import ALERT_THRESHOLD, differs_by_at_least, price_ratio
from tickloom.plans.lookups import prefilter_by_keys
from tickloom.plans.slices import Fold, Slices, Span
from tickloom.schemas import INT, LONG, PRICE, STRING, TIMESTAMP_NTZ, build_schema

MAX_TICK_AGE = MINUTE
QUOTE_SCHEMA = build_schema(
    symbol=STRING,
    record_offset=LONG,
    price=PRICE,
    volume=INT,
    event_time=TIMESTAMP_NTZ,
    ticks_seen=LONG,
)


def get_latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick, by event time and then offset, with the number of ticks seen."""
    return _get_latest_per_symbol(ticks.withColumn("ticks_seen", lit(1)))


def merge_quotes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two :func:`get_latest_quotes` results computed over disjoint sets of ticks."""
    return _get_latest_per_symbol(stored.unionByName(new))


def _get_latest_per_symbol(quotes: DataFrame) -> DataFrame:
    latest = F.max(struct("event_time", "record_offset", "price", "volume"))
    per_symbol = quotes.groupBy("symbol").agg(
        latest.alias("newest"), F.sum("ticks_seen").alias("ticks_seen")
    )
    return per_symbol.select("symbol", "newest.*", "ticks_seen").select(
        *QUOTE_SCHEMA.names
    )


def price_jumps(
    ticks: DataFrame, previous_quotes: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return priced ticks that differ by at least ``threshold`` from the symbol's last accepted tick.

    Ticks are evaluated in offset order, and any tick older than the last accepted one is ignored. The last accepted
    tick is therefore always the latest so far, so it can be computed as a running maximum without a per-tick loop.

    Args:
        previous_quotes: The :func:`get_latest_quotes` result for all priced ticks preceding ``ticks``.
    """
    columns = ["symbol", "event_time", "price"]
    # Previous quotes get a null offset, so they sort before all new ticks.
    timeline = ticks.select("record_offset", *columns).unionByName(
        previous_quotes.select(*columns), True
    )
    last_accepted = Fold(
        F.max, struct("event_time", "record_offset", "price"), Span.BEFORE
    )
    return (
        Slices(ticks, ["symbol"], ["record_offset"])
        .running(timeline, previous=last_accepted)
        .withColumn("previous_price", col("previous.price"))
        .filter(
            (col("event_time") >= col("previous.event_time"))
            & differs_by_at_least("price", "previous_price", threshold)
        )
        .withColumn("price_change", price_ratio("price", "previous_price") - 1)
        .select("record_offset", *columns, "previous_price", "price_change")
    )


def check_quotes(
    quotes: DataFrame,
    ticks: DataFrame,
    max_age: timedelta = MAX_TICK_AGE,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Match each quote to the symbol's latest priced tick as of ``fetched_at``, within a ``max_age`` lookback.

    The as-of join is a running maximum over the union of quotes and ticks, which avoids a range join.
    """
    tick = struct("event_time", "id", "price")
    candidate_ticks = _ticks_near_quotes(ticks, quotes, max_age)
    timeline = candidate_ticks.select(
        "symbol", "event_time", "id", "price", lit(False).alias("is_quote")
    ).unionByName(
        quotes.select(
            "symbol",
            col("fetched_at").alias("event_time"),
            col("response_id").alias("id"),
            col("quote_price").alias("price"),
            lit(True).alias("is_quote"),
        )
    )
    matched_tick = when(
        col("last_tick.event_time") > col("event_time") - max_age, col("last_tick")
    )
    return (
        Slices(timeline, ["symbol"], ["event_time", "is_quote", "id"])
        .running(timeline, last_tick=Fold(F.max, when(~col("is_quote"), tick)))
        .filter("is_quote")
        .select(
            col("id").alias("response_id"),
            "symbol",
            col("price").alias("quote_price"),
            col("event_time").alias("fetched_at"),
            matched_tick["id"].alias("tick_id"),
            matched_tick["price"].alias("tick_price"),
        )
        .withColumn(
            "diverges", differs_by_at_least("quote_price", "tick_price", threshold)
        )
    )


def _ticks_near_quotes(
    ticks: DataFrame, quotes: DataFrame, max_age: timedelta
) -> DataFrame:
    """Prefilter ticks to the periods that overlap a quote's lookback, since ticks far outnumber quotes."""
    lookback_bounds = quotes.select(
        "symbol",
        explode(array("fetched_at", col("fetched_at") - max_age)).alias("time"),
    )
    periods = lookback_bounds.select(
        "symbol", period_start("time", max_age).alias("period")
    ).distinct()
    return prefilter_by_keys(
        ticks.withColumn("period", period_start("event_time", max_age)), periods
    )
