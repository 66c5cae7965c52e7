"""Price series built from ticks: minute closes and returns, candles, daily reports and rolling metrics.

Ticks are pre-aggregated to one row per symbol and minute before any per-symbol window function runs, so
window partition size is bounded by the time range rather than by the symbol's tick count.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    hour,
    inline,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    minute,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    EXCHANGE_ZONE,
    MICROSECOND,
    MINUTE,
    micros_between,
    period_start,
    time_literal,
    utc_date,
    utc_to_local,
)
from tickloom.functions.prices import price_ratio, price_to_steps
from tickloom.operators.metrics import (
    MEASURES,
    WINDOW_KEY,
    merge_aggregates,
    tick_aggregates,
)
from tickloom.plans.slices import Fold, Slices, Span
from tickloom.schemas import PRICE

# From this date on, every time zone's UTC offset is a multiple of 15 minutes.
_QUARTER_HOUR_ZONES_SINCE = date(1980, 1, 1)


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a positive price, the only ones used in price series."""
    return ticks.filter(col("price") > 0)


def window_bars(
    ticks: DataFrame, duration: timedelta = MINUTE, **extra_aggs: Column
) -> DataFrame:
    """Aggregate ticks per symbol and window, taking ``open_price`` and ``close_price`` from positive prices.

    Ticks are ordered by event time, then id. The two do not fit in one long, and ordering by a struct
    would make Spark sort all ticks. Instead, a first hash aggregate groups by the id's high bits and picks
    the open and close by a sort key packed from the time and low bits. A second merges those partial bars.

    Args:
        extra_aggs: Additional tick aggregates. They must be sums or counts.
    """
    time_bits = (duration // MICROSECOND).bit_length()
    low_bits = 63 - time_bits
    offset_micros = ((col("event_time") - col("window_start")) * 1_000_000).cast("long")
    sort_key = shiftleft(offset_micros, low_bits) + col("id").bitwiseAND(
        2**low_bits - 1
    )
    partial_bars = (
        ticks.withColumn("window_start", period_start("event_time", duration))
        .withColumn("place", when(col("price") > 0, sort_key))
        .groupBy(*WINDOW_KEY, shiftright("id", low_bits).alias("high_bits"))
        .agg(
            *tick_aggregates(),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
            min_by("price", "place").alias("open_price"),
            max_by("price", "place").alias("close_price"),
            shiftright(F.min("place"), low_bits).alias("open_micros"),
            shiftright(F.max("place"), low_bits).alias("close_micros"),
        )
    )
    high_bits_range = lit(2 << time_bits).cast(
        "long" if 2 * time_bits < 62 else "decimal(19,0)"
    )
    bars = partial_bars.groupBy(*WINDOW_KEY).agg(
        *merge_aggregates(),
        *(F.sum(name).alias(name) for name in extra_aggs),
        min_by(
            "open_price", col("open_micros") * high_bits_range + col("high_bits")
        ).alias("open_price"),
        max_by(
            "close_price", col("close_micros") * high_bits_range + col("high_bits")
        ).alias("close_price"),
    )
    return bars.withColumn("window_end", col("window_start") + duration)


def minute_window_spec() -> WindowSpec:
    """Return a window spec partitioned by symbol and ordered by minute, oldest first."""
    return Window.partitionBy("symbol").orderBy("window_start")


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Return ``close_price`` and ``total_volume`` per symbol and minute, using ticks with a positive price."""
    return window_bars(priced_ticks(ticks)).select(
        *WINDOW_KEY, "close_price", "total_volume"
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add the previous minute's close as ``previous_close``, which is null after a gap."""
    is_adjacent = (
        lag("window_start").over(minute_window_spec()) == col("window_start") - MINUTE
    )
    return closes.withColumn(
        "previous_close",
        when(is_adjacent, lag("close_price").over(minute_window_spec())),
    )


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between consecutive minute closes. Returns never span a gap."""
    close_pairs = with_previous_close(minute_closes(ticks)).filter(
        col("previous_close").isNotNull()
    )
    return close_pairs.select(
        *WINDOW_KEY,
        log(price_ratio("close_price", "previous_close")).alias("log_return"),
    )


def ohlcv_bars(ticks: DataFrame, duration: timedelta = 5 * MINUTE) -> DataFrame:
    """Build OHLCV bars with a ``vwap`` computed from ticks with positive volume."""
    weight = when(col("volume") > 0, col("volume"))
    bars = window_bars(
        priced_ticks(ticks),
        duration,
        turnover=F.sum(col("price") * weight),
        shares=F.sum(weight),
    )
    vwap = col("turnover").cast("double") / col("shares")
    low = col("min_price")
    high = col("max_price")
    return bars.select(
        "symbol",
        col("window_start").alias("bar_start"),
        "open_price",
        high.alias("high_price"),
        low.alias("low_price"),
        "close_price",
        "total_volume",
        "tick_count",
        # Clamp the VWAP, since rounding can push it outside the bar's range when prices are equal.
        when(vwap < low, low).when(vwap > high, high).otherwise(vwap).alias("vwap"),
    )


def daily_summary(ticks: DataFrame) -> DataFrame:
    """Compute the open, close, TWAP, overnight gap and daily return per symbol and UTC date."""
    day_key = ["symbol", "trade_date"]
    dated_ticks = priced_ticks(ticks).withColumn("trade_date", utc_date("event_time"))
    with_durations = Slices(
        dated_ticks, day_key, ["event_time", "id"], reach=1
    ).with_neighbours(
        dated_ticks,
        lambda day_window: {
            "is_open": lag("id").over(day_window).isNull(),
            "held_for": micros_between(
                col("event_time"), lead("event_time").over(day_window)
            ),
        },
    )
    price = col("price")
    duration_micros = col("held_for")
    daily_bars = with_durations.groupBy(*day_key).agg(
        F.max(when(col("is_open"), price)).alias("open_price"),
        F.max(when(duration_micros.isNull(), price)).alias("close_price"),
        try_divide(
            F.sum(price * duration_micros).cast("double"), F.sum(duration_micros)
        ).alias("twap"),
    )
    return (
        daily_bars.withColumn(
            "twap", coalesce("twap", col("close_price").cast("double"))
        )
        .withColumn(
            "previous_close",
            lag("close_price").over(Window.partitionBy("symbol").orderBy("trade_date")),
        )
        .withColumn("overnight_gap", price_ratio("open_price", "previous_close") - 1)
        .withColumn("daily_return", price_ratio("close_price", "previous_close") - 1)
    )


def filled_minute_grid(ticks: DataFrame) -> DataFrame:
    """Return every minute from a symbol's first to last close of each date, forward-filling missing closes."""
    start = col("window_start")
    next_start = lead(start).over(
        Window.partitionBy("symbol", utc_date("window_start")).orderBy(start)
    )
    return (
        minute_closes(ticks)
        .withColumn("held_until", coalesce(next_start - MINUTE, start))
        .select(
            "*",
            posexplode(sequence(start, "held_until", lit(MINUTE))).alias(
                "stale_minutes", "minute"
            ),
        )
        .select(
            "symbol",
            col("minute").alias("window_start"),
            "close_price",
            "stale_minutes",
            when(col("stale_minutes") == 0, col("total_volume"))
            .otherwise(0)
            .alias("total_volume"),
        )
    )


def rolling_tick_metrics(
    ticks: DataFrame, duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute rolling metrics for each tick over its symbol's ticks in ``(event_time - duration, event_time]``.

    A sliding frame costs O(frame size) per tick. Instead, time is split into blocks of ``duration``,
    so a frame is a prefix (head) of the tick's block plus a suffix (tail) of the previous block. Each tick
    is emitted twice: at its event time and at the last instant before it expires. The head is then a
    forward running aggregate and the tail a backward one, both computed in linear time.
    """
    boundary_events = array(
        struct(col("event_time").alias("instant"), lit(True).alias("is_entry")),
        struct(
            (col("event_time") + duration).alias("instant"),
            lit(False).alias("is_entry"),
        ),
    )
    is_entry = col("is_entry")
    instant = col("instant")
    timeline = (
        ticks.select("id", "symbol", "price", "volume", inline(boundary_events))
        .withColumn("block", period_start(instant, duration))
        .withColumn("instant", when(is_entry, instant).otherwise(instant - MICROSECOND))
    )
    aggs = {
        "step_sum": Fold(F.sum, price_to_steps("price").cast("double")),
        "min_price": Fold(F.min, col("price")),
        "max_price": Fold(F.max, col("price")),
        "total_volume": Fold(F.sum, col("volume")),
        "tick_count": Fold(F.sum, lit(1)),
    }
    heads = {
        f"head_{n}": Fold(f.aggregate, when(is_entry, f.value), Span.UP_TO)
        for n, f in aggs.items()
    }
    tails = {
        f"tail_{n}": Fold(f.aggregate, when(~is_entry, f.value), Span.ONWARD)
        for n, f in aggs.items()
    }
    return (
        Slices(timeline, ["symbol", "block"], ["instant"], spread_ties_by="id")
        .running(timeline, **heads, **tails)
        .filter(is_entry)
        .withColumns(
            {n: f.combine(col(f"head_{n}"), col(f"tail_{n}")) for n, f in aggs.items()}
        )
        .withColumn("avg_price", col("step_sum") / 10**PRICE.scale / col("tick_count"))
        .select("id", "symbol", instant.alias("event_time"), *MEASURES)
    )


def intraday_volume_profile(
    ticks: DataFrame, time_zone: str = EXCHANGE_ZONE, slot_minutes: int = 30
) -> DataFrame:
    """Compute each intraday slot's average share of a symbol's daily volume, in exchange local time."""
    minute_of_day = hour("local_time") * 60 + minute("local_time")
    # Time zone conversion is expensive, so pre-aggregate ticks into buckets that cannot span two slots.
    bucket_start = period_start("event_time", math.gcd(slot_minutes, 15) * MINUTE)
    can_bucket = col("event_time") >= time_literal(_QUARTER_HOUR_ZONES_SINCE)
    slot_volumes = (
        ticks.filter(col("volume") > 0)
        .groupBy(
            "symbol",
            when(can_bucket, bucket_start)
            .otherwise(col("event_time"))
            .alias("stretch"),
        )
        .agg(F.sum("volume").alias("volume"))
        .repartition("symbol")
        .withColumn("local_time", utc_to_local("stretch", time_zone))
        .groupBy(
            "symbol",
            col("local_time").cast("date").alias("local_date"),
            (minute_of_day - minute_of_day % slot_minutes).alias("slot_minute"),
        )
        .agg(F.sum("volume").alias("volume"))
    )
    symbol_window = Window.partitionBy("symbol")
    date_ordered_window = symbol_window.orderBy("local_date")
    same_day_window = date_ordered_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return (
        slot_volumes.withColumn(
            "share", col("volume") / F.sum("volume").over(same_day_window)
        )
        .withColumn("day_no", dense_rank().over(date_ordered_window))
        .withColumn("days", F.max("day_no").over(symbol_window))
        .groupBy("symbol", "slot_minute")
        .agg(
            F.sum("volume").alias("total_volume"),
            (F.sum("share") / F.max("days")).alias("mean_share"),
        )
        .withColumn(
            "cumulative_share",
            F.sum("mean_share").over(symbol_window.orderBy("slot_minute")),
        )
    )
