"""Per-symbol multivariate outlier detection on each minute's tick count, volume and price range."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, lit

from tickloom.models.features import (
    ACTIVITY_FEATURES,
    start_of_last_date,
    with_activity_features,
)
from tickloom.operators.bars import priced_ticks
from tickloom.operators.metrics import WINDOW_KEY, window_totals

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27


def learned_outlier_windows(
    ticks: DataFrame, min_windows: int = 10, limit: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Fit a baseline profile per symbol on earlier dates, then score the windows of the latest date."""
    priced = priced_ticks(ticks)
    is_latest_date = col("event_time") >= start_of_last_date(priced, "event_time")
    profiles = fit_profiles(
        with_activity_features(window_totals(priced.filter(~is_latest_date))),
        min_windows,
    )
    scores = score_windows(
        with_activity_features(window_totals(priced.filter(is_latest_date))), profiles
    )
    return scores.withColumn("is_outlier", col("score") >= limit)


def fit_profiles(
    windows: DataFrame, min_windows: int, ridge: float = 1e-6
) -> DataFrame:
    """Compute each symbol's feature means and population covariance; ``ridge`` keeps the covariance invertible."""
    means = [avg(name).alias(f"mean_{i}") for i, name in enumerate(ACTIVITY_FEATURES)]
    covariances = [
        (
            covar_pop(ACTIVITY_FEATURES[i], ACTIVITY_FEATURES[j])
            + (ridge if i == j else 0.0)
        ).alias(f"cov_{i}{j}")
        for i, j in combinations_with_replacement(range(len(ACTIVITY_FEATURES)), 2)
    ]
    profiles = windows.groupBy("symbol").agg(
        count("*").alias("windows"), *means, *covariances
    )
    return profiles.filter(col("windows") >= min_windows)


def score_windows(windows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance of each window from its symbol's profile.

    Uses Gaussian elimination: each feature adds its squared residual divided by its conditional
    variance to the score, and is then regressed out of the remaining features.
    """
    num_features = len(ACTIVITY_FEATURES)
    residuals = {
        f"residual_{i}": col(name) - col(f"mean_{i}")
        for i, name in enumerate(ACTIVITY_FEATURES)
    }
    scored = windows.join(profiles, "symbol").withColumns(
        {**residuals, "score": lit(0.0)}
    )
    for pivot in range(num_features):
        residual = col(f"residual_{pivot}")
        variance = col(f"cov_{pivot}{pivot}")
        updates = {"score": col("score") + residual * residual / variance}
        for i in range(pivot + 1, num_features):
            slope = col(f"cov_{pivot}{i}") / variance
            updates[f"residual_{i}"] = col(f"residual_{i}") - slope * residual
            for j in range(i, num_features):
                updates[f"cov_{i}{j}"] = col(f"cov_{i}{j}") - slope * col(
                    f"cov_{pivot}{j}"
                )
        scored = scored.withColumns(updates)
    return scored.select(*WINDOW_KEY, "score")
