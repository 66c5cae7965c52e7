"""User-facing feed coverage: unserved symbol demand and per-watchlist alert digests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, upper

from tickloom.functions.clock import utc_date
from tickloom.operators.watchlists import explode_watchlists
from tickloom.plans.lookups import look_up, anti_join_aggregate


def unserved_symbols(
    watchlists: DataFrame, requests: DataFrame, metrics_log: DataFrame
) -> DataFrame:
    """Return watched or requested symbols that have no metrics, as candidates for the polling list."""
    watched = explode_watchlists(watchlists).select("symbol", "watchlist_id")
    requested = requests.select(
        upper("symbol").alias("symbol"), "request_id", "requested_at"
    ).distinct()
    demand = (
        watched.unionByName(requested, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            count("watchlist_id").alias("watchlists"),
            count("request_id").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    return anti_join_aggregate(demand, metrics_log, ["symbol"])


def watchlist_alert_digest(watchlists: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count alerted symbols and windows per watchlist and date, and report the symbol with the largest deviation.

    Alerts are pre-aggregated to one row per symbol and date before the join with the watchlists.
    """
    window_peaks = alerts.groupBy("symbol", "event_time").agg(
        F.max("pct_deviation").alias("peak")
    )
    daily_alerts = window_peaks.groupBy(
        "symbol", utc_date("event_time").alias("trade_date")
    ).agg(count("*").alias("windows"), F.max("peak").alias("peak"))
    return (
        look_up(
            explode_watchlists(watchlists),
            daily_alerts,
            ["symbol"],
            "inner",
            spread_by="watchlist_id",
        )
        .groupBy("watchlist_id", "trade_date")
        .agg(
            count("*").alias("alerted_symbols"),
            F.sum("windows").alias("alerted_windows"),
            F.min(struct(-col("peak"), "symbol"))["symbol"].alias("worst_symbol"),
            F.max("peak").alias("peak_deviation"),
        )
    )
