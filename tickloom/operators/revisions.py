"""Queries over the metrics log, where each window has one row per revision and the highest ``id`` is current."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from tickloom.functions.clock import HOUR, SECOND, period_start, utc_date
from tickloom.functions.prices import mean_price
from tickloom.operators.metrics import MEASURES, WINDOW_KEY, merge_aggregates
from tickloom.plans.slices import Fold, Slices


def current_metrics(log: DataFrame, *extra: str) -> DataFrame:
    """Return the current revision of each window, with any ``extra`` columns and a ``revisions`` count.

    Using one ``max_by`` per column keeps this a hash aggregate, which reduces heavily revised windows before
    the shuffle.
    """
    latest = (
        max_by(name, "id").alias(name)
        for name in ["window_end", "id", *MEASURES, *extra]
    )
    return log.groupBy(*WINDOW_KEY).agg(*latest, count("*").alias("revisions"))


def metrics_to_totals(metrics: DataFrame) -> DataFrame:
    """Convert stored metrics back to mergeable totals by weighting each mean by its tick count."""
    return metrics.withColumn("price_sum", col("avg_price") * col("tick_count"))


def revision_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each revision's number, validity interval and change type.

    ``repeat`` indicates a retried write, and ``reset`` indicates a writer that lost its state.
    """
    slices = Slices(log, WINDOW_KEY, ["id"], reach=1)

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        current = struct(*MEASURES)
        previous = lag(current).over(window)
        return {
            "valid_to": lead("created_at").over(window),
            "is_current": lead("id").over(window).isNull(),
            "change_kind": when(previous.isNull(), "first")
            .when(previous == current, "repeat")
            .when(col("tick_count") > previous["tick_count"], "grown")
            .otherwise("reset"),
        }

    return slices.running(
        slices.with_neighbours(log, build_change_columns),
        revision_no=Fold(F.sum, lit(1)),
    ).select(
        "id",
        *WINDOW_KEY,
        col("revision_no").cast("int"),
        col("created_at").alias("valid_from"),
        "valid_to",
        "is_current",
        "change_kind",
    )


def rollup_metrics(log: DataFrame) -> DataFrame:
    """Roll up current metrics per symbol to hourly, daily and all-time grains, all derived from hourly totals."""
    hourly_totals = (
        metrics_to_totals(current_metrics(log))
        .groupBy("symbol", period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            *merge_aggregates(),
            count("*").alias("windows"),
            F.min("window_start").alias("first_window"),
        )
    )
    period_by_grain = create_map(
        *(lit("hour"), col("hour_start")),
        *(lit("day"), utc_date("hour_start").cast("timestamp_ntz")),
        *(lit("all"), lit(None)),
    )
    return (
        hourly_totals.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("symbol", "grain", "period")
        .agg(
            *merge_aggregates(),
            F.sum("windows").alias("windows"),
            F.min("first_window").alias("first_window"),
        )
        .withColumns(
            {
                "period_start": coalesce("period", "first_window"),
                "avg_price": mean_price(),
            }
        )
        .select("symbol", "grain", "period_start", "windows", *MEASURES)
    )


def window_settling(
    log: DataFrame, wait_seconds: Sequence[int] = (0, 10, 30, 60, 120, 300)
) -> DataFrame:
    """Compute the hourly fraction of windows whose last revision was written within each ``wait_seconds`` of their end.

    This tells consumers that cannot handle revisions how long to wait. Windows without a write time are excluded.
    """
    delay = col("created_at") - col("window_end")
    finalized_counts = array(
        *(count_if(delay <= wait * SECOND) for wait in wait_seconds)
    )
    return (
        current_metrics(log, "created_at")
        .filter(delay.isNotNull())
        .groupBy(period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("windows"),
            map_from_arrays(lit(list(wait_seconds)), finalized_counts).alias("final"),
        )
        .select(
            "hour_start",
            "windows",
            explode("final").alias("wait_seconds", "final_windows"),
        )
        .select("hour_start", "wait_seconds", "windows", "final_windows")
        .withColumn("final_share", col("final_windows") / col("windows"))
    )
