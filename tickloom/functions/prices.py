"""Price arithmetic that is deterministic regardless of partitioning.

Prices are summed exactly and cast to double only once, so means do not depend on summation order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    rint,
    shiftright,
    try_divide,
)

from tickloom.schemas import PRICE

ALERT_THRESHOLD = 0.03
PRICE_STEP = Decimal(1).scaleb(-PRICE.scale)

# Enough precision to sum 10**14 tick prices while still leaving 16 decimal places after division.
_TICK_PRICE_SUM_TYPE = "decimal(26,4)"
_LOW_BITS = 20


def price_to_steps(price_col: str) -> Column:
    """Convert a price to an integer count of ``PRICE_STEP`` units, which is also exact as a double."""
    return rint(col(price_col).cast("double") * 10**PRICE.scale).cast("long")


def sum_of_prices(price_col: str) -> Column:
    """Return an aggregate that sums prices exactly, at about two thirds of the cost of a decimal sum.

    The high and low bits are summed separately so that neither 64-bit sum can overflow.
    """
    steps = price_to_steps(price_col)
    high_sum = F.sum(shiftright(steps, _LOW_BITS))
    low_sum = F.sum(steps.bitwiseAND(2**_LOW_BITS - 1))
    return (
        high_sum * lit(PRICE_STEP * 2**_LOW_BITS) + low_sum * lit(PRICE_STEP)
    ).cast(_TICK_PRICE_SUM_TYPE)


def mean_price() -> Column:
    """Return the unrounded mean, ``price_sum / tick_count``, or null if there are no ticks."""
    return try_divide(col("price_sum").cast("double"), col("tick_count"))


def stored_mean_price() -> Column:
    """Return the exact mean rounded to the storage type, with ties rounded away from zero."""
    return try_divide(
        col("price_sum").cast(_TICK_PRICE_SUM_TYPE), col("tick_count")
    ).cast(PRICE)


def deviation(price_col: str, mean: Column) -> Column:
    """Return the absolute relative deviation of a price from ``mean``, or null if the mean is zero."""
    return F.abs(try_divide(col(price_col).cast("double") - mean, mean))


def peak_deviation() -> Column:
    """Return a window's alert score: the relative deviation of its maximum price from its mean."""
    return deviation("max_price", mean_price())


def meets_threshold(score: Column, threshold: float) -> Column:
    """Check whether a score is at least ``threshold``; a null score evaluates to false."""
    return coalesce(score >= threshold, lit(False))


def price_ratio(price_col: str, base_col: str) -> Column:
    """Return ``price_col / base_col`` as a double. Mathematically equal ratios produce identical values."""
    return try_divide(price_to_steps(price_col), price_to_steps(base_col))


def decimal_literal(value: float) -> Column:
    """Build a decimal literal from a float's string form to avoid floating-point representation error."""
    return lit(Decimal(str(value)))


def differs_by_at_least(price_col: str, base_col: str, fraction: float) -> Column:
    """Check whether a price's relative difference from its base is at least ``fraction``, using exact decimals."""
    return F.abs(col(price_col) - col(base_col)) >= col(base_col) * decimal_literal(
        fraction
    )


def log_volume(volume_col: str) -> Column:
    """Return ``ln(1 + volume)``, treating negative volumes as zero."""
    return log1p(greatest(col(volume_col), lit(0)))
