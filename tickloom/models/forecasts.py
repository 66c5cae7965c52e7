"""One-minute-ahead alert and volume forecasts.

A single market-wide model is trained on the earlier dates and scores the latest date.
Symbol-specific behaviour is captured by trailing averages over each symbol's history, which avoids
look-ahead bias and needs no special handling for symbols unseen in training.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
)

from tickloom.functions.clock import EXCHANGE_ZONE, epoch_minutes, utc_to_local
from tickloom.functions.prices import (
    ALERT_THRESHOLD,
    deviation,
    log_volume,
    mean_price,
    peak_deviation,
    meets_threshold,
)
from tickloom.models.features import start_of_last_date
from tickloom.operators.bars import minute_window_spec
from tickloom.operators.metrics import WINDOW_KEY, window_totals
from tickloom.plans.scratch import checkpoint_frame

# Midpoint (minutes after midnight, exchange time) and half-length (minutes) of the regular trading session.
_MIDDAY, _HALF_SESSION = 12 * 60 + 45, 195


def predict_next_minute_alert(
    ticks: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Predict the probability of a next-minute alert for each symbol and window on the latest date."""
    windows = window_totals(ticks).select(
        *WINDOW_KEY,
        "window_end",
        meets_threshold(peak_deviation(), threshold).cast("double").alias("alerted"),
        log("tick_count").alias("log_ticks"),
        _log_scale_deviation(peak_deviation(), threshold).alias("peak"),
        _log_scale_deviation(deviation("min_price", mean_price()), threshold).alias(
            "dip"
        ),
    )
    trailing_means = _with_trailing_means(
        windows, {"alerted": (5, 30), "log_ticks": (5,), "peak": (5,)}
    )
    features = [
        *(
            "alerted",
            "alerted_5",
            "alerted_30",
            "log_ticks",
            "log_ticks_5",
            "log_ticks_all",
            "peak",
            "peak_5",
            "dip",
        ),
        # Smooth the alert rate with a prior of 1 alert in 50 windows to stabilise symbols with little history.
        log((col("alerted_all") * col("seen") + 1) / (col("seen") + 50)),
        _log_gap_minutes(),
        _distance_from_midday(),
    ]
    has_next_minute = lead("window_start").over(minute_window_spec()) == col(
        "window_end"
    )
    label = coalesce(
        has_next_minute & (lead("alerted").over(minute_window_spec()) == 1), lit(False)
    )
    examples = checkpoint_frame(
        trailing_means.select(
            *WINDOW_KEY,
            "window_end",
            label.alias("label"),
            array(*features).alias("features"),
        )
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "target": col("label").cast("double"),
        }
    )

    cutoff = start_of_last_date(examples, "window_start")
    # Also exclude the last minute before the cutoff: its label would leak data from the scoring date.
    train_df = examples.filter(col("window_end") < cutoff)
    scoring_df = examples.filter(col("window_start") >= cutoff)
    train_count, positive_count = train_df.agg(count("*"), count_if("label")).first()
    if positive_count in (0, train_count):
        return scoring_df.select(
            *WINDOW_KEY,
            "label",
            lit((positive_count + 1) / (train_count + 2)).alias("score"),
        )
    model = LogisticRegression(
        labelCol="target", regParam=3 / train_count, maxIter=30, tol=1e-4
    ).fit(train_df)
    score = vector_to_array(col("probability"))[1]
    return model.transform(scoring_df).select(
        *WINDOW_KEY, "label", score.alias("score")
    )


def forecast_minute_volume(ticks: DataFrame) -> DataFrame:
    """Return the actual and forecast log volume for each window on the latest date, using the symbol's history."""
    windows = window_totals(ticks).select(
        *WINDOW_KEY,
        log_volume("total_volume").alias("log_volume"),
        log("tick_count").alias("log_ticks"),
    )
    trailing_means = _with_trailing_means(
        windows, {"log_volume": (3, 10, 30), "log_ticks": (3, 10, 30)}
    )
    lag_features = [
        lag(name).over(minute_window_spec())
        for name in trailing_means.columns
        if name.startswith("log_")
    ]
    features = array(*lag_features, _log_gap_minutes(), _distance_from_midday())
    examples = checkpoint_frame(
        trailing_means.withColumn("features", features)
        .filter(col("seen") > 1)
        .select(*WINDOW_KEY, "log_volume", "features")
    ).withColumn("vector", array_to_vector(col("features")))

    is_latest_date = col("window_start") >= start_of_last_date(ticks, "event_time")
    train_df = examples.filter(~is_latest_date)
    scoring_df = examples.filter(is_latest_date)
    min_label, max_label = train_df.agg(
        F.min("log_volume"), F.max("log_volume")
    ).first()
    if min_label == max_label:
        # Training labels are absent or constant: fall back to the symbol's previous log volume (the first feature).
        return scoring_df.select(
            *WINDOW_KEY, "log_volume", col("features")[0].alias("forecast")
        )
    regression = LinearRegression(
        featuresCol="vector",
        labelCol="log_volume",
        predictionCol="forecast",
        regParam=1e-3,
        solver="normal",
    )
    return (
        regression.fit(train_df)
        .transform(scoring_df)
        .select(*WINDOW_KEY, "log_volume", "forecast")
    )


def _with_trailing_means(
    windows: DataFrame, lookbacks_by_column: Mapping[str, tuple[int, ...]]
) -> DataFrame:
    """Add a running window count per symbol (``seen``) and trailing means such as ``name_5`` and ``name_all``.

    Means include the current window and are derived from cumulative sums, so cost is independent of the lookback.
    """
    cumulative_window = minute_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_count = col("seen")
    sums = {
        f"sum_{name}": F.sum(name).over(cumulative_window)
        for name in lookbacks_by_column
    }
    means = {}
    for name, lookbacks in lookbacks_by_column.items():
        cumulative_sum = col(f"sum_{name}")
        means[f"{name}_all"] = cumulative_sum / window_count
        for lookback in lookbacks:
            rolling_sum = cumulative_sum - lag(cumulative_sum, lookback, 0.0).over(
                minute_window_spec()
            )
            means[f"{name}_{lookback}"] = rolling_sum / least(
                window_count, lit(lookback)
            )
    return (
        windows.withColumns({"seen": row_number().over(minute_window_spec()), **sums})
        .withColumns(means)
        .drop(*sums)
    )


def _log_scale_deviation(price_deviation: Column, threshold: float) -> Column:
    """Return the log of a deviation relative to the threshold, bounded to limit the effect of outlier prices."""
    return log(0.01 + least(coalesce(price_deviation / threshold, lit(0.0)), lit(10.0)))


def _log_gap_minutes() -> Column:
    """Return the log of the minutes since the symbol's previous window, capping the gap at one hour."""
    minute = epoch_minutes("window_start")
    return log(least(minute - lag(minute).over(minute_window_spec()), lit(60)))


def _distance_from_midday() -> Column:
    """Return the scaled squared distance from mid-session: 1 at the open and close, when trading is busiest."""
    local_time = utc_to_local("window_start", EXCHANGE_ZONE)
    return least(
        ((hour(local_time) * 60 + F.minute(local_time) - _MIDDAY) / _HALF_SESSION) ** 2,
        lit(1.0),
    )
