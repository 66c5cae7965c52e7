"""Features shared by several models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log

from tickloom.functions.clock import time_literal, utc_date
from tickloom.functions.prices import log_volume, price_ratio

ACTIVITY_FEATURES = ["log_ticks", "log_volume", "log_range"]


def with_activity_features(totals: DataFrame) -> DataFrame:
    """Add ``ACTIVITY_FEATURES`` (log tick count, log volume and log price range) to aggregates of priced ticks."""
    return totals.withColumns(
        {
            "log_ticks": log("tick_count"),
            "log_volume": log_volume("total_volume"),
            "log_range": log(price_ratio("max_price", "min_price")),
        }
    )


def start_of_last_date(df: DataFrame, time_col: str) -> Column:
    """Return midnight at the start of the latest date, the cutoff between training and scoring data."""
    (last_date,) = (
        df.agg(F.max(time_col).alias(time_col)).select(utc_date(time_col)).first()
    )
    return time_literal(last_date or date.min)
