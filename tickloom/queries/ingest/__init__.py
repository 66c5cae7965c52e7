"""Ingestion queries for the wire format and the tick topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.publish import republish_ticks
from tickloom.operators import topic_health, watchlists, wire
from tickloom.plans.scratch import scratch_path
from tickloom.schemas import TICK_SCHEMA
from tickloom.sources.tables import read_table

EXAMPLE_WATCHLIST = " vorlan, ,Keldro ,yorbel.b,VORLAN,nosuch,"


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every wire record into typed tick fields, with nulls for unparseable values.

    One row per record. Prices are not rounded and nothing is filtered, so this shows the raw producer output.
    """
    return wire.decode_ticks(read_table(spark, data_dir, "tick_records")).select(
        "record_offset", *TICK_SCHEMA.names
    )


def watchlist_ticks(
    spark: SparkSession, data_dir: str, setting: str = EXAMPLE_WATCHLIST
) -> DataFrame:
    """Filter the stored ticks to the symbols in a comma-separated watchlist setting.

    Entries are trimmed and upper-cased. Stored symbols are not normalised, so malformed ones never match.
    """
    return watchlists.filter_by_setting(
        read_table(spark, data_dir, "stock_ticks"), setting
    ).select("id", *TICK_SCHEMA.names)


def topic_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected records, mismatched keys and dropped fields per hour and producer.

    Identifies which producer is sending bad data. Records without a source are grouped under ``unknown``.
    """
    return topic_health.topic_source_audit(read_table(spark, data_dir, "tick_records"))


def watermark_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worst-case loss of ticks and windows for each candidate watermark delay.

    One row per delay, from zero to one hour. Use it to choose the streaming job's allowed lateness.
    """
    return topic_health.watermark_loss_sweep(
        read_table(spark, data_dir, "tick_records")
    )
