"""Registry of the derived tables that can be maintained from a tick stream, keyed by name."""

from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickloom.streaming.backlog import ActivitySessions, SlidingMetrics
from tickloom.streaming.quotes import LatestQuotes, PriceJumps
from tickloom.streaming.runner import Output
from tickloom.streaming.windows import ClosedWindows, DeduplicatedMetrics, LateTicks


class DerivedTable(Protocol):
    """A table populated from a tick stream and stored in its own directory."""

    def output(self, ticks: DataFrame) -> Output:
        """Return the streaming output that keeps the table up to date."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


DERIVED_TABLES: Mapping[str, Callable[[SparkSession, str], DerivedTable]] = {
    "closed_windows": ClosedWindows,
    "late_ticks": LateTicks,
    "deduplicated_metrics": DeduplicatedMetrics,
    "sliding_metrics": SlidingMetrics,
    "activity_sessions": ActivitySessions,
    "latest_quotes": LatestQuotes,
    "price_jumps": PriceJumps,
}
