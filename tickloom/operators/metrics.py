"""Price and volume metrics over event-time windows, and the anomaly alerts derived from them.

Windows are stored as *totals* (:data:`tickloom.schemas.WINDOW_TOTALS_SCHEMA`), which hold an exact price sum.
Totals are mergeable partial aggregates, so longer windows and incremental loads never rescan the ticks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from tickloom.functions.clock import HOUR, MINUTE, period_start
from tickloom.functions.prices import (
    ALERT_THRESHOLD,
    mean_price,
    peak_deviation,
    sum_of_prices,
)
from tickloom.schemas import ALERT_SCHEMA, METRIC_SCHEMA

WINDOW_KEY = ["symbol", "window_start"]
MEASURES = ["avg_price", "min_price", "max_price", "total_volume", "tick_count"]


def tick_aggregates() -> list[Column]:
    """Return the expressions that aggregate ticks into totals. Ticks are not deduplicated."""
    return [
        sum_of_prices("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("volume").alias("total_volume"),
        count("*").alias("tick_count"),
    ]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("tick_count").alias("tick_count"),
    ]


def window_totals(
    ticks: DataFrame, *extra: Column, length: timedelta = MINUTE
) -> DataFrame:
    """Compute totals and any ``extra`` aggregates per symbol and tumbling window. Empty windows are omitted."""
    return (
        ticks.groupBy(
            "symbol", period_start("event_time", length).alias("window_start")
        )
        .agg(*tick_aggregates(), *extra)
        .withColumn("window_end", col("window_start") + length)
    )


def sum_totals(totals: DataFrame, *extra: Column) -> DataFrame:
    """Merge the partial totals of each window and compute any ``extra`` aggregates."""
    return totals.groupBy(*WINDOW_KEY, "window_end").agg(*merge_aggregates(), *extra)


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two DataFrames of totals by symbol and window."""
    return sum_totals(stored.unionByName(new))


def sliding_totals(
    step_totals: DataFrame, length: timedelta = 5 * MINUTE, step: timedelta = MINUTE
) -> DataFrame:
    """Compute sliding-window totals from per-``step`` totals, exploding pre-aggregated rows rather than ticks."""
    if length % step:
        raise ValueError("The window length must be a multiple of the step.")
    window_starts = array(
        *(col("window_start") - offset * step for offset in range(length // step))
    )
    return (
        step_totals.withColumn("window_start", explode(window_starts))
        .groupBy(*WINDOW_KEY)
        .agg(*merge_aggregates())
        .withColumn("window_end", col("window_start") + length)
    )


def with_delivery(df: DataFrame) -> DataFrame:
    """Add a ``delivery`` column: ``received_at`` truncated to the UTC hour."""
    return df.withColumn("delivery", period_start("received_at", HOUR))


def as_metrics(totals: DataFrame, *extra: Column | str) -> DataFrame:
    """Convert totals to metrics, replacing the price sum with the unrounded mean price."""
    return totals.withColumn("avg_price", mean_price()).select(
        *METRIC_SCHEMA.names, *extra
    )


def window_metrics(ticks: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Compute the mean, min and max price, total volume and tick count per symbol and window."""
    return as_metrics(window_totals(ticks, length=length))


def detect_anomalies(
    totals: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return windows whose max price deviates from the mean by at least ``threshold``, with alert columns added.

    The filter uses the unrounded deviation and ignores the min price. Each alert reports the max price
    and uses the window end as its event time.
    """
    alert_columns = {
        "price": col("max_price"),
        "avg_price": mean_price(),
        "pct_deviation": peak_deviation(),
        "event_time": col("window_end"),
    }
    return totals.withColumns(alert_columns).filter(col("pct_deviation") >= threshold)


def price_anomalies(
    ticks: DataFrame, threshold: float = ALERT_THRESHOLD, length: timedelta = MINUTE
) -> DataFrame:
    """Return one alert per anomalous window, scored once over all its ticks."""
    return detect_anomalies(window_totals(ticks, length=length), threshold).select(
        *ALERT_SCHEMA.names
    )
