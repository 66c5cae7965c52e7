"""Queries on price series: OHLCV bars, trends, risk and market correlation."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, correlation, signals
from tickloom.sources.tables import read_table


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute OHLCV bars with a volume-weighted average price (VWAP).

    One row per symbol and period with a tick priced above zero. Ticks with the same timestamp are ordered by id.
    """
    return bars.ohlcv_bars(read_table(spark, data_dir, "stock_ticks"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day summary for each symbol.

    One row per symbol and UTC date: open, close, time-weighted average price, and the gap and return since the
    previous close.
    """
    return bars.daily_summary(read_table(spark, data_dir, "stock_ticks"))


def filled_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol to a one-minute grid, forward-filling the price for minutes without trades.

    The grid runs from a symbol's first to its last trade of each date, and ``stale_minutes`` is the age of the
    price.
    """
    return bars.filled_minute_grid(read_table(spark, data_dir, "stock_ticks"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical intraday volume distribution in half-hour buckets.

    One row per symbol and half hour of exchange (New York) time. Trading days are weighted equally.
    """
    return bars.intraday_volume_profile(read_table(spark, data_dir, "stock_ticks"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's minute closes.

    One row per symbol and minute with a close. The spans are 12 and 26 closes; a crossover signals a trend
    reversal.
    """
    return signals.exponential_averages(read_table(spark, data_dir, "stock_ticks"))


def cusum_price_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained price drift over many minutes using CUSUM.

    One row per signal. A cumulative drift of 3% triggers a signal even if no single minute would raise an alert.
    """
    return signals.cusum_price_shifts(read_table(spark, data_dir, "stock_ticks"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with at least three times the symbol's baseline volume.

    The baseline is the mean over minutes with ticks in the previous half hour; at least five are required.
    """
    return signals.volume_spikes(read_table(spark, data_dir, "stock_ticks"))


def price_band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside a band of three standard deviations around the previous 20 closes.

    Unlike a fixed percentage, the band width scales with the symbol's volatility.
    """
    return signals.price_band_breaks(read_table(spark, data_dir, "stock_ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its one-minute returns.

    One row per symbol and UTC date, not annualised. A return requires closes in two consecutive minutes.
    """
    return signals.realized_volatility(read_table(spark, data_dir, "stock_ticks"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and its recovery time.

    One row per symbol, measured on minute closes. ``recovery_time`` is null until the peak is reached again.
    """
    return signals.max_drawdown(read_table(spark, data_dir, "stock_ticks"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top ten gainers, losers and most traded symbols.

    One row per hour, leaderboard and rank. Ties are broken by symbol in ascending order.
    """
    return signals.top_movers(read_table(spark, data_dir, "stock_ticks"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth, with one row per minute.

    Counts of advancing, declining and alerting symbols distinguish market-wide moves from single-symbol issues.
    """
    return signals.market_breadth(read_table(spark, data_dir, "stock_ticks"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the rest of the market.

    One row per symbol with at least ten paired minute returns. The market return is the mean of all other symbols.
    """
    return signals.market_beta(read_table(spark, data_dir, "stock_ticks"))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation of each pair of symbols that share a watchlist.

    One row per pair with at least ten overlapping minute returns. It shows how diversified a watchlist is.
    """
    return correlation.watchlist_correlations(
        read_table(spark, data_dir, "stock_ticks"),
        read_table(spark, data_dir, "watchlists"),
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into the connected components of their correlation graph.

    One row per symbol. An edge requires a correlation of at least 0.6 over at least 20 overlapping minutes.
    """
    return correlation.comovement_groups(read_table(spark, data_dir, "stock_ticks"))
