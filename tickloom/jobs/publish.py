"""Jobs that publish ticks to a topic, from the latest vendor candles or from stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tickloom.operators.candles import (
    OK,
    encode_candle_records,
    classify_responses_without_bars,
)
from tickloom.operators.watchlists import filter_watched
from tickloom.operators.wire import encode_ticks
from tickloom.plans.scratch import cached
from tickloom.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tickloom.sources.logs import AppendLog
from tickloom.sources.topics import Topic

_UNUSABLE_RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    symbol=STRING,
    http_status=INT,
    status=STRING,
    fetched_at=TIMESTAMP_NTZ,
)


def unusable_response_log(spark: SparkSession, path: str) -> AppendLog:
    """Return the log of responses that produced no tick, with the status of each."""
    return AppendLog(spark, path, _UNUSABLE_RESPONSE_SCHEMA)


def publish_candle_ticks(
    responses: DataFrame,
    watchlists: DataFrame | None,
    topic: Topic,
    error_log: AppendLog,
    batch_id: int | None = None,
) -> None:
    """Publish the latest candle of each usable response, and append unusable responses to ``error_log``.

    Args:
        watchlists: Only symbols on one of these lists are published; ``None`` publishes all.
        batch_id: Identifies the load, making writes to a file-based topic and the error log idempotent.
    """
    with cached(classify_responses_without_bars(responses)) as classified:
        error_log.append(classified.filter(col("status") != OK), batch_id)
        filtered = (
            classified
            if watchlists is None
            else filter_watched(classified, watchlists, "response_id")
        )
        topic.publish(encode_candle_records(filtered), batch_id)


def republish_ticks(ticks: DataFrame, topic: Topic) -> None:
    """Republish stored ticks. A file-based topic uses each id as the offset and the write time as the arrival time."""
    metadata_cols = {
        "record_offset": col("id"),
        "received_at": coalesce("created_at", "event_time"),
    }
    topic.publish(encode_ticks(ticks).withColumns(metadata_cols))
