"""Watchlists defined by comma-separated symbol settings. Entries are normalised, but stored symbols are not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tickloom.functions.symbols import parse_symbol_list, parse_symbol_setting
from tickloom.plans.lookups import look_up


def filter_by_setting(df: DataFrame, setting: str) -> DataFrame:
    """Keep the rows whose symbol is listed in ``setting``. The predicate is pushed down to the scan."""
    return df.filter(col("symbol").isin(parse_symbol_setting(setting)))


def single_watchlist(spark: SparkSession, setting: str) -> DataFrame:
    """Create a single-row watchlist DataFrame from ``setting``."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("watchlist_id"), lit(setting).alias("symbols")
    )


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct symbol, with ``row_no`` in order of first appearance."""
    entries = watchlists.select(
        "watchlist_id",
        posexplode(parse_symbol_list("symbols")).alias("place", "symbol"),
    )
    return entries.select("watchlist_id", "symbol", (col("place") + 1).alias("row_no"))


def filter_watched(df: DataFrame, watchlists: DataFrame, id_col: str) -> DataFrame:
    """Keep the rows whose symbol is on any watchlist. Symbols on several watchlists do not duplicate rows."""
    watched_symbols = explode_watchlists(watchlists).select("symbol").distinct()
    return look_up(df, watched_symbols, ["symbol"], "left_semi", spread_by=id_col)
