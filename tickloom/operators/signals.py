"""Trend, risk and market-wide signals over one-minute time series."""

from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickloom.functions.clock import HOUR, epoch_minutes, utc_date
from tickloom.functions.prices import (
    ALERT_THRESHOLD,
    decimal_literal,
    peak_deviation,
    price_ratio,
)
from tickloom.operators.bars import (
    minute_window_spec,
    minute_closes,
    minute_returns,
    priced_ticks,
    window_bars,
    with_previous_close,
)
from tickloom.operators.metrics import WINDOW_KEY, window_totals
from tickloom.plans.ranking import top_rows_per_group
from tickloom.plans.smoothing import with_exponential_averages
from tickloom.plans.sweeps import Batches, map_sorted_groups
from tickloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema

_SHIFT_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP_NTZ,
    signal_no=LONG,
    direction=STRING,
    strength=DOUBLE,
)
# Tolerance for floating-point equality, relative to the magnitude of the inputs the values were computed from.
_ROUNDING_TOLERANCE = 1e-13


def exponential_averages(
    ticks: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Compute fast and slow EMAs of each symbol's minute closes, with smoothing factor ``2 / (span + 1)``."""
    alphas = {"fast_average": 2 / (fast_span + 1), "slow_average": 2 / (slow_span + 1)}
    closes = minute_closes(ticks).select(*WINDOW_KEY, "close_price")
    return with_exponential_averages(
        closes, ["symbol"], "window_start", col("close_price"), alphas
    )


def cusum_price_shifts(
    ticks: DataFrame, slack: float = 0.0005, threshold: float = 0.03
) -> DataFrame:
    """Detect gradual price drift using Page's two-sided cumulative sum (CUSUM) of minute returns.

    Only the part of each return beyond ``slack`` accumulates. Both sums reset after a signal, so the
    recurrence must be evaluated sequentially.
    """
    detect_signals = partial(_detect_cusum_signals, slack, threshold)
    return map_sorted_groups(
        minute_returns(ticks),
        ["symbol"],
        ["window_start"],
        detect_signals,
        _SHIFT_SCHEMA,
    )


def _detect_cusum_signals(
    slack: float, threshold: float, _key: tuple, batches: Batches
) -> Batches:
    up_sum, down_sum, signal_no = 0.0, 0.0, 0
    for batch in batches:
        signals = []
        for index, log_return in enumerate(batch["log_return"].to_numpy().tolist()):
            up_sum = max(0.0, up_sum + log_return - slack)
            down_sum = max(0.0, down_sum - log_return - slack)
            if up_sum >= threshold or down_sum >= threshold:
                signal_no += 1
                signals.append(
                    (
                        index,
                        signal_no,
                        "up" if up_sum >= threshold else "down",
                        max(up_sum, down_sum),
                    )
                )
                up_sum = down_sum = 0.0
        if signals:
            indices, *signal_columns = map(pa.array, zip(*signals, strict=True))
            yield pa.record_batch(
                [*batch.select(WINDOW_KEY).take(indices).columns, *signal_columns],
                names=_SHIFT_SCHEMA.names,
            )


def volume_spikes(
    ticks: DataFrame,
    lookback_minutes: int = 30,
    min_windows: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Find minutes with at least ``factor`` times the symbol's trailing mean volume, excluding empty minutes."""
    symbol_window = Window.partitionBy("symbol").orderBy("minute")

    def sum_over_lookback(value: Column) -> Column:
        """Compute a trailing sum as the difference of two running sums, so cost is independent of lookback length."""
        end_sum, start_sum = (
            coalesce(
                F.sum(value).over(
                    symbol_window.rangeBetween(Window.unboundedPreceding, -offset)
                ),
                lit(0),
            )
            for offset in (1, lookback_minutes + 1)
        )
        return end_sum - start_sum

    volume = col("total_volume")
    window_count = col("baseline_windows")
    baseline_sum = col("baseline_sum")
    is_spike = volume.cast(
        "decimal(19,0)"
    ) * window_count >= baseline_sum * decimal_literal(factor)
    return (
        window_totals(ticks)
        .withColumn("minute", epoch_minutes("window_start"))
        .withColumns(
            {
                "baseline_windows": sum_over_lookback(lit(1)),
                "baseline_sum": sum_over_lookback(volume),
            }
        )
        .filter((window_count >= min_windows) & (baseline_sum > 0) & is_spike)
        .select(
            *WINDOW_KEY,
            volume,
            window_count,
            (baseline_sum / window_count).alias("baseline_volume")
        )
        .withColumn("volume_ratio", volume / col("baseline_volume"))
    )


def price_band_breaks(
    ticks: DataFrame, lookback: int = 20, num_std: float = 3.0
) -> DataFrame:
    """Find closes at least ``num_std`` standard deviations from the mean of the symbol's previous ``lookback`` closes."""
    band_window = minute_window_spec().rowsBetween(-lookback, -1)
    return (
        minute_closes(ticks)
        .withColumn("close", col("close_price").cast("double"))
        .withColumns(
            {
                "is_full": row_number().over(minute_window_spec()) > lookback,
                "band_mean": avg("close").over(band_window),
                "band_sd": stddev_samp("close").over(band_window),
            }
        )
        .withColumn("z_score", try_divide(col("close") - col("band_mean"), "band_sd"))
        .filter(col("is_full") & (F.abs("z_score") >= num_std))
        .select(*WINDOW_KEY, "close_price", "band_mean", "band_sd", "z_score")
    )


def realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute total and downside realized volatility (root sum of squared minute returns) per symbol and date."""
    log_return = col("log_return")
    return (
        minute_returns(ticks)
        .groupBy("symbol", utc_date("window_start").alias("trade_date"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            sqrt(
                F.sum(when(log_return < 0, log_return * log_return).otherwise(0))
            ).alias("downside_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown over minute closes, and the time it recovered to the prior peak."""
    running_window = minute_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = minute_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = col("window_start")
    close = col("close_price")
    # Negate the price so that the min struct is the highest price, with ties broken by earliest time.
    peak = F.min(struct((-close).alias("negated"), start)).over(running_window)
    drawdown = struct(
        price_ratio("close_price", "peak_price").alias("share_kept"),
        start.alias("trough_time"),
        close.alias("trough_price"),
        "peak_time",
        "peak_price",
    )
    has_recovered = (start > col("trough_time")) & (close >= col("peak_price"))
    return (
        minute_closes(ticks)
        .withColumns(
            {"peak_price": -peak["negated"], "peak_time": peak["window_start"]}
        )
        .withColumn("deepest", F.min(drawdown).over(unbounded_window))
        .select("symbol", start, close, "deepest.*")
        .withColumn("drawdown", 1 - col("share_kept"))
        .groupBy(
            "symbol",
            "drawdown",
            "peak_time",
            "peak_price",
            "trough_time",
            "trough_price",
        )
        .agg(F.min(when(has_recovered, start)).alias("recovery_time"))
    )


def top_movers(
    ticks: DataFrame, top_n: int = 10, period: timedelta = HOUR
) -> DataFrame:
    """Rank the top ``gainers``, ``losers`` and ``most_traded`` symbols in each period."""
    change = col("price_change")
    volume = col("total_volume")
    leaderboard = col("board")
    leaderboards = array(
        when(change > 0, "gainers").when(change < 0, "losers"), lit("most_traded")
    )
    entries = (
        window_bars(priced_ticks(ticks), period)
        .withColumnRenamed("window_start", "hour_start")
        .withColumn("price_change", price_ratio("close_price", "open_price") - 1)
        .withColumn("board", explode(array_compact(leaderboards)))
    )
    rank_by_volume = leaderboard == "most_traded"
    order = [
        when(rank_by_volume, volume).desc(),
        when(~rank_by_volume, F.abs(change)).desc(),
        "symbol",
    ]
    ranked = top_rows_per_group(entries, ["hour_start", "board"], order, top_n)
    return ranked.select("hour_start", leaderboard, "row_no", "symbol", change, volume)


def market_breadth(ticks: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Count the traded, alerting, advancing, declining and unchanged symbols per minute."""
    close = col("close_price")
    previous_close = col("previous_close")
    return (
        with_previous_close(window_bars(ticks))
        .groupBy("window_start")
        .agg(
            count("*").alias("symbols"),
            F.sum("total_volume").alias("total_volume"),
            count_if(peak_deviation() >= threshold).alias("alerting"),
            count_if(close > previous_close).alias("advancing"),
            count_if(close < previous_close).alias("declining"),
            count_if(close == previous_close).alias("unchanged"),
            avg(price_ratio("close_price", "previous_close")).alias("mean_ratio"),
        )
    )


def market_beta(ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Compute the beta and correlation of each symbol's returns against the mean return of all other symbols.

    The leave-one-out mean subtracts the symbol's own return from the minute's total, avoiding a pairwise self-join.
    """
    returns = minute_returns(ticks)
    symbol_return = col("log_return")
    market_return = col("market_return")
    totals = returns.groupBy("window_start").agg(
        F.sum(symbol_return).alias("return_sum"), count("*").alias("symbols")
    )
    symbol_varies = F.max(symbol_return) > F.min(symbol_return)
    market_varies = F.max(market_return) - F.min(
        market_return
    ) > _ROUNDING_TOLERANCE * F.max(F.abs(symbol_return) + F.abs(market_return))
    covariance = when(market_varies, covar_pop(symbol_return, market_return))
    stddev_product = when(
        symbol_varies, stddev_pop(symbol_return) * stddev_pop(market_return)
    )
    return (
        returns.join(totals.filter(col("symbols") > 1), "window_start")
        .withColumn(
            "market_return", (col("return_sum") - symbol_return) / (col("symbols") - 1)
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("common_minutes"),
            try_divide(covariance, var_pop(market_return)).alias("beta"),
            try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(col("common_minutes") >= min_minutes)
    )
