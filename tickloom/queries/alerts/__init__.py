"""Queries that generate and analyse price alerts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import alerts, metrics
from tickloom.sources.tables import read_table


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute windows whose maximum price deviates from their mean by at least 3%.

    One row per anomalous window, timestamped at the window end. Each window is scored once, over all its ticks.
    """
    return metrics.price_anomalies(read_table(spark, data_dir, "stock_ticks"))


def two_sided_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose maximum or minimum price deviates from their mean by at least 3%.

    The ``down`` rows are drops that the alert rule misses, since it checks only the maximum price.
    """
    return alerts.two_sided_anomalies(read_table(spark, data_dir, "stock_ticks"))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each alerted window is still anomalous in its latest revision.

    One row per alerted window. Alerts are never retracted, so many ``faded`` outcomes mean that the rule fires
    too early.
    """
    return alerts.alert_outcomes(
        read_table(spark, data_dir, "stock_anomalies"),
        read_table(spark, data_dir, "stock_metrics"),
    )


def missed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that were anomalous in the metrics log but are missing from the alert log.

    One row per missed window. The two logs are written independently, so this query reconciles them.
    """
    return alerts.missed_alerts(
        read_table(spark, data_dir, "stock_metrics"),
        read_table(spark, data_dir, "stock_anomalies"),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the alert rule fires over a grid of window durations and thresholds.

    One row per duration and threshold, for tuning alert volume before changing the live job.
    """
    return alerts.threshold_sweep(read_table(spark, data_dir, "stock_ticks"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's alerts into incidents, with a maximum gap of five minutes.

    One row per incident, so a prolonged anomaly is reported once rather than every minute.
    """
    return alerts.anomaly_episodes(price_anomalies(spark, data_dir))


def anomaly_trigger_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first tick at which each window became anomalous, and whether it remained so.

    One row per window that ever fires when its ticks are replayed in write order. This is the earliest point at
    which a streaming job could have raised the alert.
    """
    return alerts.anomaly_trigger_ticks(read_table(spark, data_dir, "stock_ticks"))


def alert_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price and volume in the 1, 5 and 30 minutes after each alert.

    One row per alert and horizon. The forward returns show whether alerts have predictive value.
    """
    return alerts.alert_follow_through(read_table(spark, data_dir, "stock_ticks"))
