"""Tick topic audits: data quality per source, and late data loss per watermark delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lit,
    map_keys,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    when,
)

from tickloom.functions.clock import HOUR, MINUTE, SECOND, period_start
from tickloom.operators.wire import (
    ACCEPTED,
    MALFORMED,
    validate_records_with_bytes,
    message_fields,
    message_text,
    valid_ticks,
)
from tickloom.plans.barriers import compute_once
from tickloom.plans.lookups import look_up
from tickloom.plans.scratch import checkpoint_frame, stage_as_parquet
from tickloom.plans.slices import (
    GLOBAL_GROUP_COLUMN,
    Fold,
    Slices,
    Span,
    with_global_group,
)
from tickloom.schemas import TICK_SCHEMA

# Fast path: an object with exactly four commas that ends in an unescaped source string cannot have a sixth field.
_PLAIN_SOURCE_PATTERN = r'\A(?:[^,]*+,){4} ?"source": ?"([^",\\]++)"\}\z'


def topic_source_audit(records: DataFrame) -> DataFrame:
    """Count rejected records, key/symbol mismatches and records with extra fields, per hour and source."""
    is_accepted = col("verdict") == ACCEPTED
    source = coalesce(when(col("verdict") != MALFORMED, col("source")), lit("unknown"))
    has_key_mismatch = ~col("record_key").eqNullSafe(col("symbol").cast("binary"))
    return (
        _with_dropped_fields(validate_records_with_bytes(records))
        .groupBy(
            period_start("received_at", HOUR).alias("hour_start"),
            source.alias("source"),
        )
        .agg(
            count("*").alias("records"),
            count_if(~is_accepted).alias("rejected"),
            count_if(is_accepted & has_key_mismatch).alias("key_mismatches"),
            count_if(is_accepted & col("has_extra_field")).alias("extra_field_records"),
        )
    )


def _with_dropped_fields(records: DataFrame) -> DataFrame:
    """Add ``source`` (null unless a string) and ``has_extra_field``. Only messages the regex misses are reparsed."""
    plain_source = col("_plain")
    fallback_text = when(plain_source == "", message_text())
    extracted = compute_once(
        records, _plain=regexp_extract(message_text(), _PLAIN_SOURCE_PATTERN, 1)
    )
    parsed = compute_once(
        extracted,
        _sender=from_json(fallback_text, "source variant")["source"],
        _names=map_keys(message_fields(fallback_text)),
    )
    parsed_source = when(
        schema_of_variant("_sender") == "STRING", col("_sender").cast("string")
    )
    return parsed.select(
        *records.columns,
        when(plain_source != "", plain_source).otherwise(parsed_source).alias("source"),
        (size(array_except("_names", lit([*TICK_SCHEMA.names, "source"]))) > 0).alias(
            "has_extra_field"
        ),
    )


def watermark_loss_sweep(
    records: DataFrame, delay_seconds: Sequence[int] = (0, 30, 60, 120, 300, 900, 3600)
) -> DataFrame:
    """Compute the worst-case data loss for each watermark delay, assuming one tick per micro-batch.

    A one-minute window closes at the first offset that advances the watermark to its end, and its later ticks
    are dropped. Ticks therefore only need to be compared with those closing offsets, which avoids sorting them.
    """
    decoded = valid_ticks(records).withColumn(
        "window_end", period_start("event_time", MINUTE) + MINUTE
    )
    ticks = stage_as_parquet(
        decoded.select("record_offset", "symbol", "volume", "event_time", "window_end")
    )

    def aggregate_window_loss(delay: int) -> Column:
        is_late = col("record_offset") > col(f"closes_{delay}")
        loss = struct(
            count_if(is_late).alias("ticks"),
            F.sum(when(is_late, col("volume"))).alias("volume"),
        )
        return loss.alias(f"lost_{delay}")

    def aggregate_total_loss(delay: int) -> Column:
        loss = col(f"lost_{delay}")
        return struct(
            lit(delay).alias("delay_seconds"),
            coalesce(F.sum(loss["ticks"]), lit(0)).alias("lost_ticks"),
            coalesce(F.sum(loss["volume"]), lit(0)).alias("lost_volume"),
            count_if(loss["ticks"] > 0).alias("damaged_windows"),
            count_if(loss["ticks"] == col("tick_count")).alias("lost_windows"),
        )

    return (
        look_up(
            ticks,
            _closing_offsets(ticks, delay_seconds),
            ["window_end"],
            "left",
            spread_by="record_offset",
        )
        .groupBy("symbol", "window_end")
        .agg(count("*").alias("tick_count"), *map(aggregate_window_loss, delay_seconds))
        .agg(array(*map(aggregate_total_loss, delay_seconds)).alias("losses"))
        .select(inline("losses"))
    )


def _closing_offsets(ticks: DataFrame, delay_seconds: Sequence[int]) -> DataFrame:
    """For each window and delay, find the lowest offset with an event time at or after ``window_end + delay``."""
    by_second = ticks.groupBy(
        "window_end", period_start("event_time", SECOND).alias("time")
    )
    first_offsets = checkpoint_frame(
        by_second.agg(F.min("record_offset").alias("first_offset"))
    )
    delay = col("delay")
    deadlines = (
        first_offsets.select("window_end")
        .distinct()
        .withColumn("delay", explode(lit(list(delay_seconds))))
        .withColumn("time", col("window_end") + delay * lit(SECOND))
    )
    timeline = with_global_group(
        first_offsets.unionByName(deadlines, allowMissingColumns=True), "time"
    )
    return (
        Slices(timeline, [GLOBAL_GROUP_COLUMN], ["time"], spread_ties_by="delay")
        .running(timeline, closes=Fold(F.min, col("first_offset"), Span.ONWARD))
        .groupBy("window_end")
        .agg(
            *(
                F.min(when(delay == secs, col("closes"))).alias(f"closes_{secs}")
                for secs in delay_seconds
            )
        )
    )
