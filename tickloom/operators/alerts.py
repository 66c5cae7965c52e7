"""Alert rule analysis: missed alerts, firing rates, trigger ticks and post-alert price moves."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    lag,
    last,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    when,
)

from tickloom.functions.clock import MINUTE, epoch_minutes, period_start
from tickloom.functions.prices import (
    ALERT_THRESHOLD,
    PRICE_STEP,
    deviation,
    decimal_literal,
    mean_price,
    peak_deviation,
    price_ratio,
    meets_threshold,
)
from tickloom.operators.bars import window_bars
from tickloom.operators.metrics import WINDOW_KEY, merge_aggregates, window_totals
from tickloom.plans.lookups import prefilter_by_keys, anti_join_aggregate
from tickloom.plans.scratch import stage_as_parquet
from tickloom.plans.slices import Fold, Slices
from tickloom.schemas import FRACTION

# Well above the floating-point rounding error of a deviation score.
_THRESHOLD_TOLERANCE = 1e-9


def two_sided_anomalies(
    ticks: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return windows whose max or min price deviates from the mean by at least ``threshold``.

    ``direction`` is ``up``, ``down`` or ``both``.
    """
    is_spike = deviation("max_price", col("avg_price")) >= threshold
    is_dip = deviation("min_price", col("avg_price")) >= threshold
    direction = when(is_spike & is_dip, "both").when(is_spike, "up").otherwise("down")
    return (
        window_totals(ticks)
        .withColumn("avg_price", mean_price())
        .filter(is_spike | is_dip)
        .select(
            *WINDOW_KEY,
            "avg_price",
            "min_price",
            "max_price",
            direction.alias("direction")
        )
    )


def alert_outcomes(
    alerts: DataFrame, metrics_log: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Classify each alerted window by its latest revision as ``confirmed``, ``faded`` or ``no_metrics``."""
    join_keys = ["symbol", "event_time"]
    alerted_windows = alerts.groupBy(*join_keys).agg(
        count("*").alias("alerts"),
        F.min("id").alias("first_id"),
        F.max("pct_deviation").alias("peak_deviation"),
    )
    latest_revisions = (
        metrics_log.withColumnRenamed("window_end", "event_time")
        .groupBy(*join_keys)
        .agg(*(max_by(name, "id").alias(name) for name in ("avg_price", "max_price")))
    )
    final_score = deviation("max_price", col("avg_price").cast("double"))
    outcome = when(col("max_price").isNull(), "no_metrics").when(
        final_score >= threshold, "confirmed"
    )
    return alerted_windows.join(latest_revisions, join_keys, "left").select(
        *alerted_windows.columns,
        final_score.alias("final_deviation"),
        outcome.otherwise("faded").alias("outcome")
    )


def missed_alerts(
    metrics_log: DataFrame, alerts: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return windows with an anomalous revision but no alert, as happens when the alert writer fails.

    Stored means are rounded, so a revision counts only if it is anomalous regardless of rounding direction.
    """
    mean = col("avg_price")
    max_error = lit(PRICE_STEP / 2)
    is_anomaly = F.abs(col("max_price") - mean) - max_error >= (
        F.abs(mean) + max_error
    ) * decimal_literal(threshold)
    anomalous_windows = (
        metrics_log.filter((mean != 0) & is_anomaly)
        .groupBy("symbol", col("window_end").alias("event_time"))
        .agg(
            count("*").alias("anomalous_revisions"),
            F.min("id").alias("first_metric_id"),
            F.max(deviation("max_price", mean.cast("double"))).alias("peak_deviation"),
        )
    )
    return anti_join_aggregate(anomalous_windows, alerts, ["symbol", "event_time"])


def anomaly_episodes(alerts: DataFrame, max_pause: timedelta = 5 * MINUTE) -> DataFrame:
    """Sessionize each symbol's alerts (one per window) into episodes, splitting on gaps longer than ``max_pause``."""
    symbol_window = Window.partitionBy("symbol").orderBy("event_time")
    starts_episode = (
        col("event_time") > lag("event_time").over(symbol_window) + max_pause
    )
    return (
        alerts.withColumn("starts_episode", starts_episode)
        .withColumn("episode", count_if("starts_episode").over(symbol_window))
        .groupBy("symbol", "episode")
        .agg(
            F.min("event_time").alias("first_alert"),
            F.max("event_time").alias("last_alert"),
            count("*").alias("alerts"),
            F.max("pct_deviation").alias("peak_deviation"),
            F.max("price").alias("peak_price"),
        )
        .drop("episode")
    )


def threshold_sweep(
    ticks: DataFrame,
    window_minutes: Sequence[int] = (1, 5, 15, 60),
    thresholds: Sequence[float] = (0.01, 0.02, 0.03, 0.05, 0.10),
) -> DataFrame:
    """Count the alerts that each window length and threshold would produce, in a single scan of the ticks."""
    minute = col("minute")
    length = col("window_minutes")
    per_symbol = (
        window_totals(ticks)
        .withColumn("minute", epoch_minutes("window_start"))
        .withColumn("window_minutes", explode(lit(list(window_minutes))))
        .groupBy(length, "symbol", minute - pmod(minute, length))
        .agg(*merge_aggregates())
        .select(length, "symbol", peak_deviation().alias("score"))
        .groupBy(length, "symbol")
        .agg(
            count("*").alias("windows"),
            array(
                *(count_if(col("score") >= threshold) for threshold in thresholds)
            ).alias("fired"),
        )
    )
    levels = lit(list(thresholds))
    cells = per_symbol.select(
        length,
        "windows",
        explode(map_from_arrays(levels, "fired")).alias("level", "alerts"),
    )
    # Add a zero row for every combination so the grid is complete even when there are no ticks.
    zero_grid = (
        ticks.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(window_minutes))).alias("window_minutes"))
        .select(
            length,
            lit(0).alias("windows"),
            explode(levels).alias("level"),
            lit(0).alias("alerts"),
        )
    )
    return (
        cells.unionByName(zero_grid)
        .groupBy(length, col("level").cast(FRACTION).alias("threshold"))
        .agg(
            F.sum("windows").alias("windows"),
            F.sum("alerts").alias("alerts"),
            count_if(col("alerts") > 0).alias("alerted_symbols"),
        )
    )


def anomaly_trigger_ticks(
    ticks: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Replay each window in write order to find the first tick at which its score reaches ``threshold``."""
    candidate_ticks = _filter_candidate_ticks(ticks, threshold)
    running_totals = Slices(candidate_ticks, WINDOW_KEY, ["id"]).running(
        candidate_ticks,
        price_sum=Fold(F.sum, col("price")),
        max_price=Fold(F.max, col("price")),
        tick_count=Fold(F.sum, lit(1)),
    )
    is_anomaly = meets_threshold(col("score"), threshold)
    anomalous_id = when(is_anomaly, col("id"))
    return (
        running_totals.withColumn("score", peak_deviation())
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min(anomalous_id).alias("trigger_id"),
            min_by("tick_count", anomalous_id).alias("trigger_no"),
            min_by("score", anomalous_id).alias("trigger_deviation"),
            max_by(is_anomaly, "id").alias("still_anomalous"),
        )
        .filter(col("trigger_id").isNotNull())
    )


def _filter_candidate_ticks(ticks: DataFrame, threshold: float) -> DataFrame:
    """Prefilter ticks to the windows that could trigger an alert.

    A running mean is never below the minimum price, so a window with a narrow range of positive prices cannot fire.
    """
    low = col("min_price").cast("double")
    high = col("max_price")
    candidates = window_totals(ticks).filter(
        (low <= 0) | (high >= low * (1 + threshold - _THRESHOLD_TOLERANCE))
    )
    windowed = ticks.select(
        "id",
        "symbol",
        "price",
        period_start("event_time", MINUTE).alias("window_start"),
    )
    filtered = prefilter_by_keys(windowed, candidates.select(*WINDOW_KEY))
    return windowed if filtered is windowed else stage_as_parquet(filtered)


def alert_follow_through(
    ticks: DataFrame,
    horizon_minutes: Sequence[int] = (1, 5, 30),
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute the price, forward return, tick count and volume for each horizon after an alert.

    The symbol's running totals are snapshotted at the alert time and at the end of each horizon.
    A horizon's totals are the difference between those two snapshots.
    """
    alert_window = Window.partitionBy("symbol", "event_time").orderBy("horizon_minutes")
    later_ticks = col("ticks") - first("ticks").over(alert_window)
    horizon_metrics = _get_horizon_snapshots(ticks, horizon_minutes, threshold).select(
        "symbol",
        "event_time",
        "horizon_minutes",
        first("price").over(alert_window).alias("base_price"),
        when(later_ticks > 0, col("price")).alias("later_price"),
        (price_ratio("later_price", "base_price") - 1).alias("forward_return"),
        later_ticks.alias("later_ticks"),
        (col("volume") - first("volume").over(alert_window)).alias("later_volume"),
    )
    return horizon_metrics.filter(col("horizon_minutes") > 0)


def _get_horizon_snapshots(
    ticks: DataFrame, horizon_minutes: Sequence[int], threshold: float
) -> DataFrame:
    """Return the latest ``price`` and cumulative ``ticks`` and ``volume`` per alert and horizon, including 0."""
    is_priced = col("price") > 0
    priced_volume = when(is_priced, col("volume")).otherwise(0)
    minute_bars = window_bars(
        ticks, trades=count_if(is_priced), volume=F.sum(priced_volume)
    )
    horizon = col("horizon_minutes")
    is_bar_row = horizon.isNull()
    snapshot_horizons = when(
        peak_deviation() >= threshold, lit([None, 0, *horizon_minutes])
    )
    running_window = Window.partitionBy("symbol").orderBy("minute")
    return (
        minute_bars.withColumn("horizon_minutes", explode_outer(snapshot_horizons))
        .withColumn("minute", epoch_minutes("window_start") + coalesce(horizon, lit(0)))
        .select(
            "symbol",
            col("window_end").alias("event_time"),
            horizon,
            last(when(is_bar_row, col("close_price")), ignorenulls=True)
            .over(running_window)
            .alias("price"),
            F.sum(when(is_bar_row, col("trades"))).over(running_window).alias("ticks"),
            F.sum(when(is_bar_row, col("volume"))).over(running_window).alias("volume"),
        )
        .filter(~is_bar_row)
    )
