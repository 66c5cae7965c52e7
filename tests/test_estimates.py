"""Tests for sketches and models using brute-force references, error bounds and held-out accuracy."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import parse_time, make_df, ticks, values
from tests.compare import assert_same_rows, run_sql
from tickloom.functions.clock import time_literal
from tickloom.models import factors, forecasts, regimes, segments
from tickloom.operators import correlation
from tickloom.queries import estimates
from tickloom.queries.definitions import sql_definition
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.tables import read_table, table_path

ACTIVITY_FEATURES = ["log_ticks", "log_volume", "log_range"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load(data_dir: str, name: str = "stock_ticks") -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql_definition(name), data_dir).to_pandas()


def build_return_matrix(data_dir: str) -> pd.DataFrame:
    """Build a minute-by-symbol matrix of log returns, filling missing values with 0."""
    returns = run_sql_definition("minute_returns", data_dir)
    return returns.pivot(
        index="window_start", columns="symbol", values="log_return"
    ).fillna(0)


def build_activity_features(data_dir: str, period: str) -> pd.DataFrame:
    valid_ticks = (
        load(data_dir).astype({"price": float, "volume": "int64"}).query("price > 0")
    )
    groups = valid_ticks.groupby(["symbol", valid_ticks.event_time.dt.floor(period)])
    features = [
        groups.size(),
        1 + groups.volume.sum().clip(lower=0),
        groups.price.max() / groups.price.min(),
    ]
    return np.log(pd.concat(features, axis=1, keys=ACTIVITY_FEATURES))


def make_ticks_from_returns(spark, returns: np.ndarray):
    """Build one tick per minute and symbol, treating each column of ``returns`` as a symbol."""
    prices = (1000 * np.exp(np.cumsum(returns, axis=0))).round(4)
    rows = [
        (f"S{n:03}", price, 1, parse_time("14:00") + timedelta(minutes=m))
        for (m, n), price in np.ndenumerate(prices)
    ]
    return ticks(spark, *rows)


def compute_log_returns(ticks_df) -> pd.DataFrame:
    prices = (
        ticks_df.toPandas()
        .pivot(index="event_time", columns="symbol", values="price")
        .astype(float)
    )
    return np.log(prices).diff().dropna()


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    ticks_pdf = load(data_dir)
    prices = ticks_pdf.groupby(["symbol", ticks_pdf.event_time.dt.date]).price
    actual = values(estimates.approx_price_quantiles(spark, data_dir))
    assert len(actual) == prices.ngroups
    for symbol, day, count, *quantiles in actual:
        group = prices.get_group((symbol, day))
        assert count == len(group)
        for probability, price in zip((0.01, 0.5, 0.99), quantiles, strict=True):
            ranks = np.arange((group < price).sum(), (group <= price).sum()) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ticks_pdf = load(data_dir).drop(columns=["id", "created_at"])
    expected = {}
    for grain, freq in (("hour", "h"), ("day", "D")):
        for start, group in ticks_pdf.groupby(ticks_pdf.event_time.dt.floor(freq)):
            approx_counts = (
                pytest.approx(n, rel=0.05, abs=2)
                for n in (group.symbol.nunique(), len(group.drop_duplicates()))
            )
            expected[grain, start] = (len(group), *approx_counts)
    assert {
        row[:2]: row[2:]
        for row in values(estimates.approx_distinct_ticks(spark, data_dir))
    } == expected


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data_dir):
    keyed_records = load(data_dir, "tick_records").dropna(subset="record_key")
    hours = keyed_records.received_at.dt.floor("h")
    counts = keyed_records.groupby(
        [hours, keyed_records.record_key.str.decode("utf-8", "replace")]
    ).size()
    totals = hours.value_counts()
    actual = values(estimates.approx_heavy_keys(spark, data_dir))
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for hour, key, total, estimate in actual:
        assert total == totals[hour] and counts[hour, key] >= 0.008 * total
        assert abs(estimate - counts[hour, key]) <= 0.002 * total


@pytest.mark.parametrize("block", [4, 2048])
def test_peers_are_top_five_by_cosine_similarity(spark, data_dir, block):
    return_matrix = build_return_matrix(data_dir).loc[:, lambda returns: returns.any()]
    normalized = return_matrix / np.linalg.norm(return_matrix, axis=0)
    similarities = normalized.T @ normalized
    actual = correlation.peer_symbols(
        read_table(spark, data_dir, "stock_ticks"), max_block_symbols=block
    ).toPandas()
    assert set(actual.symbol) == set(similarities)
    for symbol, peers in actual.sort_values("row_no").groupby("symbol"):
        np.testing.assert_allclose(
            peers.similarity, similarities[symbol].drop(symbol).nlargest(5), atol=1e-9
        )
        np.testing.assert_allclose(
            peers.similarity, similarities[symbol][peers.peer], atol=1e-9
        )


def test_correlations_are_independent_of_block_size(spark, medium_dir):
    ticks_df, watchlists_df = (
        read_table(spark, medium_dir, name) for name in ("stock_ticks", "watchlists")
    )
    results_by_query = {
        "comovement_groups": correlation.comovement_groups(
            ticks_df, max_block_symbols=8
        ),
        "watchlist_correlations": correlation.watchlist_correlations(
            ticks_df, watchlists_df, max_block_symbols=8
        ),
    }
    for name, result_df in results_by_query.items():
        assert_same_rows(result_df, run_sql(sql_definition(name), medium_dir))


def test_sparse_watchlist_pairs_match_pairwise_correlations(spark):
    ticks_df = make_ticks_from_returns(
        spark, np.random.default_rng(8).normal(0, 0.01, (15, 60))
    )
    watchlists_df = make_df(
        spark,
        TABLE_SCHEMAS["watchlists"],
        [(n, f"s{n:03},s{n + 30:03}") for n in range(30)],
    )
    expected = compute_log_returns(ticks_df).corr()
    actual = values(
        correlation.watchlist_correlations(ticks_df, watchlists_df),
        "symbol_a",
        "symbol_b",
        "correlation",
    )
    assert len(actual) == 30
    assert all(
        value == pytest.approx(expected[symbol_a][symbol_b])
        for symbol_a, symbol_b, value in actual
    )


def assert_principal_components(
    actual: pd.DataFrame, return_matrix: pd.DataFrame
) -> None:
    correlations = return_matrix.loc[:, return_matrix.nunique() > 1].corr()
    top_eigenvalues = np.linalg.eigvalsh(correlations)[::-1][:3]
    loadings = actual.pivot(index="symbol", columns="factor_no", values="loading")
    np.testing.assert_allclose(
        np.diag(loadings.T @ correlations @ loadings), top_eigenvalues, rtol=0.01
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=0.01)
    np.testing.assert_allclose(
        actual.groupby("factor_no").explained_share.max(),
        top_eigenvalues / len(loadings),
        rtol=0.01,
    )


def test_factors_match_principal_components(spark, data_dir):
    assert_principal_components(
        estimates.return_factors(spark, data_dir).toPandas(),
        build_return_matrix(data_dir),
    )


def test_factors_with_more_symbols_than_minutes(spark):
    ticks_df = make_ticks_from_returns(
        spark, np.random.default_rng(5).normal(0, 0.01, (12, 30))
    )
    assert_principal_components(
        factors.return_factors(ticks_df).toPandas(), compute_log_returns(ticks_df)
    )


def test_outlier_scores_are_squared_mahalanobis_distances(spark, data_dir):
    windows = build_activity_features(data_dir, "min")
    expected = {}
    cutoff = windows.index.get_level_values("event_time").max().floor("D")
    for symbol, symbol_windows in windows.groupby("symbol"):
        symbol_windows = symbol_windows.droplevel("symbol")
        train_windows = symbol_windows[symbol_windows.index < cutoff]
        if len(train_windows) >= 10:
            inverse_cov = np.linalg.inv(train_windows.cov(ddof=0) + 1e-6 * np.eye(3))
            for minute, deviation in (
                symbol_windows[symbol_windows.index >= cutoff] - train_windows.mean()
            ).iterrows():
                score = deviation @ inverse_cov @ deviation
                expected[symbol, minute] = (
                    pytest.approx(score, rel=1e-6),
                    score >= 16.27,
                )
    assert {
        row[:2]: row[2:]
        for row in values(estimates.learned_outlier_windows(spark, data_dir))
    } == expected


def squared_distances_to_centroids(
    points: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_k_means_cost(points: np.ndarray, seed: int) -> float:
    initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
    for _ in range(100):
        distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_reference_k_means(spark, data_dir):
    actual = (
        estimates.cluster_symbol_days(spark, data_dir)
        .toPandas()
        .sort_values(["symbol", "trade_date"])
    )
    features = build_activity_features(data_dir, "D").to_numpy()
    labels = actual.segment.to_numpy()
    np.testing.assert_allclose(actual[ACTIVITY_FEATURES], features, atol=1e-9)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = squared_distances_to_centroids(points, labels)
    assert (
        set(labels) == set(range(5))
        and (distances.argmin(axis=1) == labels).mean() >= 0.99
    )
    cost = distances[np.arange(len(labels)), labels].sum()
    assert cost <= 1.2 * min(converged_k_means_cost(points, seed) for seed in range(10))


def test_cluster_count_does_not_exceed_distinct_feature_vectors(spark):
    ticks_df = ticks(spark, *((f"S{n}", 1, 10 ** (n % 2), "14:30") for n in range(8)))
    assert values(
        segments.cluster_symbol_days(ticks_df).groupBy("segment").count()
    ) == [(0, 4), (1, 4)]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_alert_predictions_beat_current_deviation_baseline_on_auc(spark, medium_dir):
    windows = run_sql_definition("window_metrics", medium_dir)
    alerts = set(
        run_sql_definition("price_anomalies", medium_dir)[
            ["symbol", "event_time"]
        ].itertuples(index=False, name=None)
    )
    predictions = (
        estimates.predict_next_minute_alert(spark, medium_dir).toPandas().merge(windows)
    )
    assert (
        len(predictions)
        == (windows.window_start >= windows.window_start.max().floor("D")).sum()
    )
    next_window_keys = zip(
        predictions.symbol, predictions.window_end + timedelta(minutes=1), strict=True
    )
    assert list(predictions.label) == [key in alerts for key in next_window_keys]
    deviation = (predictions.max_price.astype(float) / predictions.avg_price - 1).abs()
    assert predictions.score.between(0, 1).all()
    assert area_under_curve(predictions.score, predictions.label) > area_under_curve(
        deviation, predictions.label
    )


def test_volume_forecasts_beat_naive_baseline(spark, medium_dir):
    windows = run_sql_definition("window_metrics", medium_dir).sort_values(
        "window_start"
    )
    windows["actual"] = np.log1p(windows.total_volume.clip(lower=0))
    windows["previous"] = windows.groupby("symbol").actual.shift()
    predictions = (
        estimates.forecast_minute_volume(spark, medium_dir).toPandas().merge(windows)
    )
    assert (
        len(predictions)
        == windows.previous[
            windows.window_start >= windows.window_start.max().floor("D")
        ].count()
    )
    np.testing.assert_allclose(predictions.log_volume, predictions.actual)
    assert np.linalg.norm(
        predictions.forecast - predictions.actual
    ) <= 0.95 * np.linalg.norm(predictions.previous - predictions.actual)


@pytest.mark.parametrize(
    ("model", "column", "minutes_seen"),
    [
        (forecasts.predict_next_minute_alert, "score", 1),
        (forecasts.forecast_minute_volume, "forecast", 0),
    ],
)
def test_forecasts_have_no_lookahead_bias(
    spark, awkward_dir, model, column, minutes_seen
):
    ticks_df = read_table(spark, awkward_dir, "stock_ticks")
    cutoff = parse_time("2025-03-10T14:05")
    is_past = col("event_time") < time_literal(cutoff + timedelta(minutes=minutes_seen))
    perturbed_df = ticks_df.withColumns(
        {name: when(is_past, col(name)).otherwise(7) for name in ("price", "volume")}
    )
    original_forecast_df, perturbed_forecast_df = (
        model(input_df)
        .where(col("window_start") <= time_literal(cutoff))
        .select("symbol", "window_start", column)
        for input_df in (ticks_df, perturbed_df.to(ticks_df.schema))
    )
    assert not original_forecast_df.isEmpty()
    assert_same_rows(original_forecast_df, perturbed_forecast_df)


def test_detects_high_volatility_regime_and_ignores_single_outlier(spark):
    is_turbulent = (np.arange(300) >= 120) & (np.arange(300) < 180)
    returns = np.random.default_rng(6).normal(
        0, np.where(is_turbulent, 0.01, 0.001)[:, None], (300, 3)
    )
    returns[40, 0] = 0.02
    returns[:, 2] = 0
    actual = regimes.volatility_regimes(
        make_ticks_from_returns(spark, returns)
    ).toPandas()
    labels = (
        actual.pivot(index="window_start", columns="symbol", values="regime")
        == "turbulent"
    )
    assert (labels.S000 == is_turbulent).mean() > 0.95 and (
        labels.S001 == is_turbulent
    ).mean() > 0.95
    assert labels.S000.iloc[:100].sum() <= 3 and not labels.S002.any()


def test_assigns_regime_to_every_minute(spark, data_dir):
    actual = estimates.volatility_regimes(spark, data_dir).toPandas()
    assert (
        len(actual)
        == len(actual.merge(run_sql_definition("minute_closes", data_dir)))
        == len(run_sql_definition("minute_closes", data_dir))
    )
    assert (
        actual.turbulent_probability.between(0, 1).all()
        and (actual.regime_volatility > 0).all()
    )
    mean_abs_move = actual.move.abs().groupby(actual.regime).mean()
    assert mean_abs_move["turbulent"] > 2 * mean_abs_move["calm"]
