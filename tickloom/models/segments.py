"""Clustering of trading days by activity and price range, so alert settings can be tuned per segment."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tickloom.functions.clock import utc_date
from tickloom.models.features import ACTIVITY_FEATURES, with_activity_features
from tickloom.operators.bars import priced_ticks
from tickloom.operators.metrics import tick_aggregates
from tickloom.plans.scratch import cached, checkpoint_frame


def cluster_symbol_days(
    ticks: DataFrame, num_segments: int = 5, num_restarts: int = 6
) -> DataFrame:
    """Assign each symbol and date a ``segment`` using k-means on standardised activity features.

    K-means can converge to a poor local optimum, so several seeded restarts run in parallel and the best is kept.
    """
    key_cols = ["symbol", "trade_date"]
    totals = (
        priced_ticks(ticks)
        .groupBy("symbol", utc_date("event_time").alias("trade_date"))
        .agg(*tick_aggregates())
    )
    daily_features = checkpoint_frame(
        with_activity_features(totals).select(*key_cols, *ACTIVITY_FEATURES)
    )
    if daily_features.isEmpty():
        return daily_features.withColumn("segment", lit(0))

    assembled_df = VectorAssembler(
        inputCols=ACTIVITY_FEATURES, outputCol="activity"
    ).transform(daily_features)
    scaled_df = (
        StandardScaler(inputCol="activity", outputCol="features", withMean=True)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    with cached(scaled_df.select("features")) as features, ThreadPoolExecutor(
        num_restarts
    ) as pool:

        @inheritable_thread_target(ticks.sparkSession)
        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=num_segments, seed=seed, initSteps=4, maxIter=100, tol=5e-3
            ).fit(features)

        best_model = min(pool.map(fit, range(num_restarts)), key=_model_sort_key)
        non_empty_clusters = [
            cluster
            for cluster, size in enumerate(best_model.summary.clusterSizes)
            if size
        ]
    segment = array_position(lit(non_empty_clusters), col("prediction")) - 1
    return best_model.transform(scaled_df).select(
        *key_cols, *ACTIVITY_FEATURES, segment.cast("int").alias("segment")
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, breaking ties by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
