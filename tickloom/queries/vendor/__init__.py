"""Queries over the quote vendor's responses and candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from tickloom.jobs import publish
from tickloom.jobs.candle_history import CandleHistory
from tickloom.operators import candles, vendor_health, wire
from tickloom.plans.scratch import scratch_path
from tickloom.sources.tables import read_table


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed response as usable or by its failure reason.

    Returns one row per response. The status is ``ok`` or the first match among ``http_error``, ``malformed``,
    ``rate_limited``, ``api_error``, ``no_data`` and ``bad_candle``.
    """
    return _read_screened_responses(spark, data_dir).select(
        "response_id", "symbol", "status"
    )


def newest_candle_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest candle of each usable response as a tick, with its time relabelled and converted to UTC.

    The tick price is the candle's close. A candle returned by several polls produces one tick per poll.
    """
    return candles.newest_candle_ticks(_read_screened_responses(spark, data_dir)).drop(
        "fetched_at"
    )


def upsert_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into the candle history in two incremental loads, earlier responses first.

    Returns one row per symbol and bar, with values from the latest response. Unlike the topic, the history
    includes the bars between polls.
    """
    responses = read_table(spark, data_dir, "candle_responses")
    (median_id,) = responses.agg(percentile_approx("response_id", 0.5, 100)).first()
    in_first_load = col("response_id") < lit(median_id)
    history = CandleHistory(spark, scratch_path(spark, "candles"))
    history.load(responses.filter(in_first_load))
    history.load(responses.filter(~in_first_load))
    return history.read()


def vendor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's outages (consecutive failed polls), with their cause and recovery time.

    Returns one row per outage. ``rate_limited`` distinguishes an insufficient polling quota from vendor downtime.
    """
    return vendor_health.vendor_outages(_read_screened_responses(spark, data_dir))


def candle_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated and unpublished candles per symbol and date.

    Only the latest candle is published, so polling too often double-counts volume and polling too rarely
    loses it.
    """
    return vendor_health.candle_poll_coverage(
        _read_classified_responses(spark, data_dir)
    )


def candle_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored ticks with the vendor's candles per symbol and date.

    Counts the minutes present in only one of the two feeds, and the ticks priced outside the range of their
    minute's candle.
    """
    history = vendor_health.candle_history(
        vendor_health.extract_bar_observations(
            _read_classified_responses(spark, data_dir)
        )
    )
    return vendor_health.candle_tick_reconciliation(
        history, read_table(spark, data_dir, "stock_ticks")
    )


def _read_screened_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.classify_responses_without_bars(
        read_table(spark, data_dir, "candle_responses")
    )


def _read_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.classify_responses(read_table(spark, data_dir, "candle_responses"))
