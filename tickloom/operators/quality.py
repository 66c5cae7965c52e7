"""Data quality checks on stored ticks: bad prints, stale prices, feed gaps, ingestion lag and malformed symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    SECOND,
    micros_between,
    period_start,
    utc_date,
)
from tickloom.functions.prices import ALERT_THRESHOLD, differs_by_at_least
from tickloom.functions.symbols import clean_symbol
from tickloom.plans.barriers import compute_once
from tickloom.plans.lookups import look_up
from tickloom.plans.quantiles import BUCKET_COLUMN, exact_percentiles, with_bucket
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.slices import (
    GLOBAL_GROUP_COLUMN,
    SLICE_COLUMN,
    Fold,
    Slices,
    Span,
    with_global_group,
)

_DAY_KEY = ["symbol", "trade_date"]
_BLOCK_KEY = ["symbol", "block"]
_TICK_ORDER = ["event_time", "id"]


def bad_prints(
    ticks: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return ticks priced at or below zero, or far from the median of the ``radius`` same-day ticks on each side."""
    output_columns = ["id", "symbol", "event_time", "price"]
    price = col("price")
    priced = ticks.filter(price > 0).select(
        *output_columns, utc_date("event_time").alias("trade_date")
    )
    offsets = {
        f"neighbour_{radius + offset}": offset
        for offset in range(-radius, radius + 1)
        if offset
    }
    with_neighbours = Slices(
        priced, _DAY_KEY, _TICK_ORDER, reach=radius
    ).with_neighbours(
        priced,
        lambda window: {
            name: F.lag(price, offset).over(window) for name, offset in offsets.items()
        },
    )
    # The median lies between the min and max, so skip the sort for ticks safely within the threshold of both.
    min_price, max_price = (fn(*offsets).cast("double") for fn in (least, greatest))
    margin = threshold * (1 - 1e-6)
    candidates = with_neighbours.filter(
        (price >= min_price * (1 + margin)) | (price <= max_price * (1 - margin))
    )

    count = size("around")
    middle_values = [get("around", shiftright(n, 1)) for n in (count - 1, count)]
    outliers = (
        compute_once(candidates, around=sort_array(array_compact(array(*offsets))))
        .withColumn("median", (middle_values[0] + middle_values[1]) / 2)
        .filter(
            (count >= min_neighbours)
            & differs_by_at_least("price", "median", threshold)
        )
        .select(
            *output_columns,
            col("median").cast("double").alias("local_median"),
            lit("outlier").alias("reason"),
        )
    )
    non_positive = ticks.filter(price <= 0).select(
        *output_columns, lit("not_positive").alias("reason")
    )
    return outliers.unionByName(non_positive, allowMissingColumns=True)


def frozen_price_runs(ticks: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Find runs of at least ``min_ticks`` consecutive ticks of a symbol with the same price.

    Runs are detected within each slice, then partial runs are merged across slice boundaries.
    """
    slices = Slices(ticks, ["symbol"], _TICK_ORDER, reach=1)
    price = col("price")
    with_boundaries = slices.with_neighbours(
        ticks.select("symbol", *_TICK_ORDER, price),
        lambda window: {
            "opens": ~price.eqNullSafe(F.lag(price).over(window)),
            "closes": ~price.eqNullSafe(lead(price).over(window)),
        },
    )
    is_complete = col("opens") & col("closes")
    segments = (
        with_boundaries.filter(~is_complete | lit(min_ticks <= 1))
        .withColumn(
            "first_id",
            last(when(col("opens"), col("id")), ignorenulls=True).over(slices.window),
        )
        .groupBy("symbol", SLICE_COLUMN, "first_id", price)
        .agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            F.count("*").alias("tick_count"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
        .filter(~is_complete | (col("tick_count") >= min_ticks))
    )
    # Each slice has at most two incomplete segments. A segment that does not start a run continues the previous one.
    merge_window = Window.partitionBy(
        "symbol", when(is_complete, col("first_id"))
    ).orderBy(SLICE_COLUMN, "opens")
    return (
        segments.withColumn(
            "first_id", last("first_id", ignorenulls=True).over(merge_window)
        )
        .groupBy("first_id", "symbol")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min(price).alias("price"),
            F.sum("tick_count").alias("tick_count"),
        )
        .filter(col("tick_count") >= min_ticks)
    )


def feed_gaps(ticks: DataFrame, min_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Find each symbol's intraday gaps and count the ticks of other symbols during each gap.

    Zero ``other_ticks`` indicates a feed-wide outage. The count is the difference between two
    cumulative tick counts, which avoids a range join between gaps and ticks.
    """
    gaps = checkpoint_frame(_find_gaps(ticks, min_gap))
    boundaries = array(
        struct(col("gap_start").alias("event_time"), lit(-1).alias("sign")),
        struct(
            (col("gap_end") - MICROSECOND).alias("event_time"), lit(1).alias("sign")
        ),
    )
    probes = gaps.select(struct(*gaps.columns).alias("gap"), inline(boundaries))
    counts = checkpoint_frame(_count_feed_ticks(ticks, probes))
    timeline = with_global_group(
        counts.unionByName(probes, allowMissingColumns=True), "event_time"
    )
    return (
        Slices(timeline, [GLOBAL_GROUP_COLUMN], ["event_time"], spread_ties_by="gap")
        .running(timeline, position=Fold(F.sum, col("count")))
        .filter(col("sign").isNotNull())
        .groupBy("gap.symbol", "gap.gap_start", "gap.gap_end")
        .agg(F.sum(col("position") * col("sign")).alias("other_ticks"))
        .withColumn(
            "gap_seconds", micros_between(col("gap_start"), col("gap_end")) / 1_000_000
        )
        .select(*gaps.columns, "gap_seconds", "other_ticks")
    )


def _count_feed_ticks(ticks: DataFrame, probes: DataFrame) -> DataFrame:
    """Count ticks by event time, at only the granularity that the probe timestamps require.

    Tick times are truncated to the second, unless that would move them across a probe.
    """
    time = col("event_time")
    second = period_start("event_time", SECOND).alias("second")
    probe_bounds = probes.groupBy(second).agg(
        F.min(time).alias("first_probe"), F.max(time).alias("last_probe")
    )
    bucket_time = (
        when(time > col("last_probe"), col("last_probe") + MICROSECOND)
        .when(time > col("first_probe"), time)
        .otherwise(col("second"))
    )
    joined = look_up(
        ticks.select("id", time, second),
        probe_bounds,
        ["second"],
        "left",
        spread_by="id",
    )
    return joined.groupBy(bucket_time.alias("event_time")).count()


def _find_gaps(ticks: DataFrame, min_gap: timedelta) -> DataFrame:
    """Find gaps from the first and last tick of each ``min_gap`` bucket, since no gap can fit inside one bucket."""
    buckets = ticks.groupBy(
        "symbol",
        utc_date("event_time").alias("trade_date"),
        period_start("event_time", min_gap),
    ).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    previous_end = F.lag("last_time").over(
        Window.partitionBy(*_DAY_KEY).orderBy("first_time")
    )
    candidates = buckets.select(
        "symbol", previous_end.alias("gap_start"), col("first_time").alias("gap_end")
    )
    return candidates.filter(col("gap_end") > col("gap_start") + min_gap)


def ingest_lag_profile(ticks: DataFrame, block_bits: int = 18) -> DataFrame:
    """Compute exact ingestion lag quantiles and out-of-order tick counts per symbol and date.

    A single aggregation produces both the lag histogram and each symbol's max event time per block of ids. Ids are
    unique, so a block holds at most ``2**block_bits`` ticks and hot symbols can be split without sampling.
    """
    lag = micros_between(col("event_time"), col("created_at"))
    block = shiftright("id", block_bits)
    enriched = ticks.withColumns(
        {"trade_date": utc_date("event_time"), "lag": lag, "block": block}
    )
    summary = checkpoint_frame(
        with_bucket(enriched, "lag")
        .groupingSets(
            [[*_DAY_KEY, BUCKET_COLUMN], _BLOCK_KEY], *_DAY_KEY, BUCKET_COLUMN, "block"
        )
        .agg(F.count("*").alias("count"), F.max("event_time").alias("event_time"))
    )
    histogram = summary.filter(col("block").isNull())
    blocks = summary.filter(col("block").isNotNull())
    percentiles = {"median_lag_us": 50, "p99_lag_us": 99, "max_lag_us": 100}
    lag_quantiles = exact_percentiles(enriched, _DAY_KEY, "lag", percentiles, histogram)
    unknown_count = col("tick_count") - coalesce("known", lit(0))
    return (
        _count_out_of_order(enriched, blocks.select(*_BLOCK_KEY, "event_time"))
        .join(lag_quantiles, _DAY_KEY, "left")
        .select(
            *_DAY_KEY,
            "tick_count",
            unknown_count.alias("unknown_lags"),
            *percentiles,
            "out_of_order",
        )
    )


def _count_out_of_order(ticks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count total and out-of-order ticks per symbol and date.

    Each block is seeded with a null-id row holding the max event time of the symbol's earlier blocks.
    """
    previous_max = Fold(F.max, col("event_time"), Span.BEFORE)
    seed_rows = (
        Slices(blocks, ["symbol"], ["block"])
        .running(blocks, event_time=previous_max)
        .drop(SLICE_COLUMN)
    )
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ticks.select(*_BLOCK_KEY, "id", "event_time")
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "is_behind", col("event_time") < F.max("event_time").over(running_window)
        )
        .filter(col("id").isNotNull())
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(
            F.count("*").alias("tick_count"),
            count_if("is_behind").alias("out_of_order"),
        )
    )


def stray_symbols(ticks: DataFrame) -> DataFrame:
    """Find malformed stored symbols that no watchlist can match, with the tick count of their normalized form.

    Lookup keys are normalized but stored symbols are not, so these ticks are missing from their symbol's metrics.
    """
    is_clean = (col("symbol") == col("clean_symbol")) & (col("symbol") != "")
    clean_ticks = F.sum(when(is_clean, col("tick_count")).otherwise(0))
    return (
        ticks.groupBy("symbol")
        .agg(
            clean_symbol(col("symbol")).alias("clean_symbol"),
            F.count("*").alias("tick_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn("clean_ticks", clean_ticks.over(Window.partitionBy("clean_symbol")))
        .filter(~is_clean)
    )
