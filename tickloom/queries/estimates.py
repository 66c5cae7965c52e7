"""Approximate and machine learning queries. Tests check their error bounds and held-out accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import factors, forecasts, outliers, regimes, segments
from tickloom.operators import correlation, sketches
from tickloom.sources.tables import read_table


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily median price and a price range that is robust to rare bad prints.

    One row per symbol and date. Each percentile is a traded price within 0.1% of the true rank.
    """
    return sketches.approx_price_quantiles(read_table(spark, data_dir, "stock_ticks"))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbol and tick counts per hour and per day.

    The difference between ``tick_count`` and the estimated ``distinct_ticks`` is a cheap measure of duplication.
    """
    return sketches.approx_distinct_ticks(read_table(spark, data_dir, "stock_ticks"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the topic's records in an hour.

    One row per hour and key, with its estimated count. These keys cause partition skew in the topic.
    """
    return sketches.approx_heavy_keys(read_table(spark, data_dir, "tick_records"))


def approx_peer_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by minute returns.

    One row per symbol and peer, ranked by cosine similarity. Missing returns are treated as 0.
    """
    return correlation.peer_symbols(read_table(spark, data_dir, "stock_ticks"))


def predict_next_minute_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an alert in the next minute, for each window of the latest date.

    A logistic regression is trained on the earlier dates. ``label`` is the observed outcome.
    """
    return forecasts.predict_next_minute_alert(
        read_table(spark, data_dir, "stock_ticks")
    )


def forecast_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each window of the latest date.

    A linear regression is trained on the earlier dates. ``forecast`` and the actual ``log_volume`` are on a log
    scale.
    """
    return forecasts.forecast_minute_volume(read_table(spark, data_dir, "stock_ticks"))


def learned_outlier_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each symbol and minute of the latest date.

    The score jointly compares tick count, volume and price range with the symbol's earlier dates.
    """
    return outliers.learned_outlier_windows(read_table(spark, data_dir, "stock_ticks"))


def cluster_symbol_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols' trading days into five segments by activity and price range.

    One row per symbol and date, so that alert settings can be tuned by activity level.
    """
    return segments.cluster_symbol_days(read_table(spark, data_dir, "stock_ticks"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top three common factors of minute returns and each symbol's exposure to them.

    One row per symbol and factor. The overall sign of each factor is arbitrary.
    """
    return factors.return_factors(read_table(spark, data_dir, "stock_ticks"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's minutes into calm and turbulent volatility regimes.

    One row per symbol and minute with a close, with the probability of turbulence and the regime's volatility.
    """
    return regimes.volatility_regimes(read_table(spark, data_dir, "stock_ticks"))
