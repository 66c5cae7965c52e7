"""Volatility regime detection (calm or turbulent) using a two-state hidden Markov model per symbol.

Returns follow a Student-t distribution with a state-specific scale. Its heavy tails and a prior that
favours self-transitions prevent a single bad tick from being classified as a regime change.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit, log, pmod, sqrt, when, xxhash64

from tickloom.functions.clock import epoch_minutes, utc_date
from tickloom.functions.prices import price_ratio
from tickloom.operators.bars import minute_closes
from tickloom.operators.metrics import WINDOW_KEY
from tickloom.plans.scratch import checkpoint_frame
from tickloom.plans.workers import ship_library
from tickloom.schemas import DOUBLE, STRING, TIMESTAMP_NTZ, build_schema

_FITTED_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP_NTZ,
    move=DOUBLE,
    turbulent_probability=DOUBLE,
    calm_scale=DOUBLE,
    turbulent_scale=DOUBLE,
)
_MINUTES_PER_FIT = 100_000
_DEGREES_OF_FREEDOM = 4
# Priors as pseudo-observations: state transitions, and returns at multiples of the symbol's typical magnitude.
_PRIOR_TRANSITION_COUNTS = np.array([[50.0, 1.0], [2.0, 30.0]])
_PRIOR_SCALES = np.array([1.3, 4.0])
_PRIOR_MOVE_COUNT = 5
_MIN_TYPICAL_MOVE = 1e-12


def volatility_regimes(ticks: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Label each symbol's minutes ``calm`` or ``turbulent``, with the turbulent probability and regime volatility.

    ``move`` is the log return since the symbol's previous close that day, scaled to one minute. Labels use
    the full day's data, so they are retrospective and not a forecast. Each model is fitted on one row per minute
    of its symbol, and symbols are batched to benefit from NumPy vectorisation.
    """
    ship_library(ticks.sparkSession)
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("window_start")
    minute = epoch_minutes("window_start")
    log_return = log(price_ratio("close_price", "previous_close"))
    returns = checkpoint_frame(
        minute_closes(ticks)
        .withColumn("trade_date", utc_date("window_start"))
        .withColumns(
            {
                "previous_close": lag("close_price").over(day_window),
                "pause": minute - lag(minute).over(day_window),
            }
        )
        .select(*WINDOW_KEY, (log_return / sqrt("pause")).alias("move"))
    )
    num_batches = max(
        math.ceil(returns.count() / _MINUTES_PER_FIT),
        ticks.sparkSession.sparkContext.defaultParallelism,
    )
    is_turbulent = col("turbulent_probability") > 0.5
    scale = when(is_turbulent, col("turbulent_scale")).otherwise(col("calm_scale"))
    return (
        returns.withColumn(
            "batch", pmod(xxhash64("symbol"), lit(num_batches)).cast("int")
        )
        .repartitionById(num_batches, "batch")
        .groupBy("batch")
        .applyInArrow(lambda table: _fit_symbols(table, num_iterations), _FITTED_SCHEMA)
        .select(
            *WINDOW_KEY,
            "move",
            when(is_turbulent, "turbulent").otherwise("calm").alias("regime"),
            "turbulent_probability",
            (scale * math.sqrt(_DEGREES_OF_FREEDOM / (_DEGREES_OF_FREEDOM - 2))).alias(
                "regime_volatility"
            ),
        )
    )


def _fit_symbols(table: pa.Table, num_iterations: int) -> pa.Table:
    """Run Baum-Welch on a batch of symbols, treating each symbol-day as an independent sequence."""
    table, step_sizes = _sort_by_step(table)
    symbol_indices = (
        table["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sum_by_symbol = partial(
        np.apply_along_axis, partial(np.bincount, symbol_indices), -1
    )
    is_observed = table["move"].is_valid().to_numpy()
    squared_returns = table["move"].fill_null(0.0).to_numpy() ** 2

    is_nonzero = squared_returns > 0
    mean_log_squares = sum_by_symbol(
        np.log(np.where(is_nonzero, squared_returns, 1))
    ) / np.maximum(sum_by_symbol(is_nonzero), 1)
    base_variances = np.where(
        sum_by_symbol(is_nonzero) > 0, np.exp(mean_log_squares), _MIN_TYPICAL_MOVE**2
    )
    prior_variances = np.outer(_PRIOR_SCALES**2, base_variances)
    variances = prior_variances
    transition_counts = np.zeros((2, 2, len(base_variances)))
    for _ in range(num_iterations):
        smoothed_counts = transition_counts + _PRIOR_TRANSITION_COUNTS[:, :, None]
        transition_probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        row_variances = variances.take(symbol_indices, axis=-1)
        kernel_base = 1 + squared_returns / (_DEGREES_OF_FREEDOM * row_variances)
        likelihoods = np.where(
            is_observed,
            1
            / (
                np.sqrt(row_variances * kernel_base)
                * kernel_base ** (_DEGREES_OF_FREEDOM / 2)
            ),
            1,
        )
        state_probs, pair_probs = _forward_backward(
            likelihoods, transition_probs.take(symbol_indices, axis=-1), step_sizes
        )
        weighted_squares = (
            state_probs
            * squared_returns
            * (_DEGREES_OF_FREEDOM + 1)
            / (_DEGREES_OF_FREEDOM * kernel_base)
        )
        state_counts = sum_by_symbol(state_probs * is_observed)
        variances = (
            sum_by_symbol(weighted_squares) + _PRIOR_MOVE_COUNT * prior_variances
        ) / (state_counts + _PRIOR_MOVE_COUNT)
        transition_counts = sum_by_symbol(pair_probs)

    turbulent_probs = np.where(
        (variances[1] >= variances[0])[symbol_indices], state_probs[1], state_probs[0]
    )
    scales = np.sqrt(np.sort(variances, axis=0))[:, symbol_indices]
    return pa.table(
        [*table.select([*WINDOW_KEY, "move"]).columns, turbulent_probs, *scales],
        names=_FITTED_SCHEMA.names,
    )


def _sort_by_step(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort rows by time step within the day, longest sequences first, and count the rows at each step.

    The sequences active at each step are then always a prefix of those at the previous step.
    """
    table = table.sort_by([(name, "ascending") for name in WINDOW_KEY])
    is_day_start = table["move"].is_null().to_numpy()
    sequence_ids = np.cumsum(is_day_start) - 1
    steps = np.arange(len(table)) - np.flatnonzero(is_day_start)[sequence_ids]
    return table.take(
        np.lexsort((sequence_ids, -np.bincount(sequence_ids)[sequence_ids], steps))
    ), np.bincount(steps)


def _forward_backward(
    likelihoods: np.ndarray, transition_probs: np.ndarray, step_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's posterior probabilities for every state and every (previous, current) state pair."""
    starts = np.cumsum(step_sizes) - step_sizes
    step_slices = [
        (slice(prev_start, prev_start + size), slice(start, start + size))
        for (prev_start, start), size in zip(
            pairwise(starts), step_sizes[1:], strict=True
        )
    ]
    # Initialise each day from the stationary distribution.
    forward = likelihoods * np.stack([transition_probs[1, 0], transition_probs[0, 1]])
    forward /= forward.sum(axis=0)
    pair_probs = transition_probs * likelihoods
    for prev, curr in step_slices:
        pair_probs[:, :, curr] *= forward[:, None, prev]
        marginals = pair_probs[:, :, curr].sum(axis=0)
        pair_probs[:, :, curr] /= marginals
        forward[:, curr] = marginals / marginals.sum(axis=0)
    state_probs = forward
    for prev, curr in reversed(step_slices):
        pair_probs[:, :, curr] *= state_probs[:, curr]
        state_probs[:, prev] = pair_probs[:, :, curr].sum(axis=1)
    pair_probs[:, :, : step_sizes[0]] = 0
    return state_probs.clip(0, 1), pair_probs
