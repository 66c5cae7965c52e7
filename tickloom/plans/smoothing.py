"""Exponential moving averages (EMAs) computed from running sums, avoiding a Python UDF."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, last, lit, row_number, when

# Cap the weight within a block at about 1e260, so that multiplying by a price cannot overflow a double.
_MAX_LOG_WEIGHT = 600
# A value that has decayed by a factor of about 1e-35 is negligible at double precision.
_NEGLIGIBLE_LOG_DECAY = 80


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    alphas: Mapping[str, float],
) -> DataFrame:
    """Add one EMA per smoothing factor ``a``: ``a * value + (1 - a) * previous EMA``, seeded with the first value.

    With ``d = 1 - a``, the EMA at step ``n`` is ``d**n`` times a running sum of ``a * value / d**n``.
    Those terms would overflow, so ``n`` resets in every block of a few thousand rows, and each block
    carries over the previous block's final value. Blocks are long enough for older values to be negligible.
    """
    decay_rates = {name: -math.log1p(-alpha) for name, alpha in alphas.items()}
    block_size = int(_MAX_LOG_WEIGHT / max(decay_rates.values()))
    eligible_rates = {
        name: rate
        for name, rate in decay_rates.items()
        if rate * block_size >= _NEGLIGIBLE_LOG_DECAY
    }

    series_window = Window.partitionBy(*keys).orderBy(order)
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index = col("_index")
    step = col("_index") % block_size

    def compute_block_ema(name: str, rate: float) -> Column:
        term = value.cast("double") * when(index == 0, 1.0).otherwise(alphas[name])
        return F.sum(term * exp(step * rate)).over(block_window) / exp(step * rate)

    def compute_carry(name: str, rate: float) -> Column:
        end_value = when(step == block_size - 1, col(name))
        previous = last(end_value, ignorenulls=True).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(previous / exp((step + 1) * rate), lit(0.0))

    ema_df = (
        df.withColumn("_index", row_number().over(series_window) - 1)
        .withColumn("_block", index - step)
        .withColumns(
            {
                name: compute_block_ema(name, rate)
                for name, rate in eligible_rates.items()
            }
        )
        .withColumns(
            {
                name: col(name) + compute_carry(name, rate)
                for name, rate in eligible_rates.items()
            }
        )
        .drop("_index", "_block")
    )
    remaining_alphas = {
        name: alpha for name, alpha in alphas.items() if name not in eligible_rates
    }
    return (
        with_exponential_averages(ema_df, keys, order, value, remaining_alphas)
        if remaining_alphas
        else ema_df
    )
