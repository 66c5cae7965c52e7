"""Streaming jobs that compare individual ticks.

A stateful operator keyed by symbol would cause skew by sending all ticks for a hot symbol to one task.
These jobs process each batch as a whole and persist their state in small tables instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit

from tickloom.functions.clock import HOUR, period_start
from tickloom.functions.prices import ALERT_THRESHOLD
from tickloom.operators.bars import priced_ticks
from tickloom.operators.candles import (
    newest_candle_ticks,
    classify_responses_without_bars,
)
from tickloom.operators.quotes import (
    MAX_TICK_AGE,
    QUOTE_SCHEMA,
    check_quotes,
    merge_quotes,
    get_latest_quotes,
    price_jumps,
)
from tickloom.plans.lookups import look_up
from tickloom.plans.ranking import top_rows_per_group
from tickloom.plans.scratch import checkpoint_frame
from tickloom.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    PRICE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tickloom.sources.logs import AppendLog
from tickloom.sources.partials import PartialLog
from tickloom.sources.versioned import LoadId, VersionedTable
from tickloom.streaming.runner import Output

_PRICE_JUMP_SCHEMA = build_schema(
    record_offset=LONG,
    symbol=STRING,
    event_time=TIMESTAMP_NTZ,
    price=PRICE,
    previous_price=PRICE,
    price_change=DOUBLE,
)
_PRICE_POINT_SCHEMA = build_schema(
    id=LONG, symbol=STRING, price=PRICE, event_time=TIMESTAMP_NTZ
)
_QUOTE_CHECK_SCHEMA = build_schema(
    response_id=LONG,
    symbol=STRING,
    quote_price=PRICE,
    tick_id=LONG,
    tick_price=PRICE,
    diverges=BOOLEAN,
)
_QUOTE_CHECK_LOG_SCHEMA = build_schema(
    _QUOTE_CHECK_SCHEMA, fetched_at=TIMESTAMP_NTZ, checked_in=LONG
)


class LatestQuotes:
    """A table of the latest tick per symbol. A late tick never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, QUOTE_SCHEMA)

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that upserts each batch of a tick stream."""
        return Output(
            "latest_quotes", ticks, self._write, [self._table], single_pass=True
        )

    def read(self) -> DataFrame:
        """Return the latest quote for each symbol."""
        return self._table.read()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(
            get_latest_quotes(batch), merge_quotes, LoadId("latest_quotes", batch_id)
        )


class PriceJumps:
    """An alert table of ticks whose change from the symbol's previous price meets ``threshold``."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = ALERT_THRESHOLD
    ):
        self._jumps = AppendLog(spark, f"{path}/jumps", _PRICE_JUMP_SCHEMA)
        self._last_used = VersionedTable(spark, f"{path}/last_used", QUOTE_SCHEMA)
        self._threshold = threshold

    def output(self, ticks: DataFrame) -> Output:
        """Return an output that detects price jumps in a tick stream."""
        return Output(
            "price_jumps",
            priced_ticks(ticks).drop("received_at"),
            self._write,
            [self._last_used],
        )

    def read(self) -> DataFrame:
        """Return the price jumps detected so far."""
        return self._jumps.read().select(*_PRICE_JUMP_SCHEMA.names)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # The state table is committed last, so any batch applied to it is complete. Skip such a batch on
        # retry to avoid comparing it with itself.
        if self._last_used.last_applied("price_jumps") < batch_id:
            self._jumps.append(
                price_jumps(batch, self._last_used.read(), self._threshold), batch_id
            )
            self._last_used.merge(
                get_latest_quotes(batch), merge_quotes, LoadId("price_jumps", batch_id)
            )


class QuoteChecks:
    """A table that compares each vendor quote with the latest tick as of its fetch time.

    Either stream may lag by any amount, which a watermarked stream-stream join would not allow. Both are
    persisted instead. Each batch checks its new quotes and rechecks stored quotes in the symbols and time
    periods affected by its ticks. Results are appended, and only the latest one per quote is returned on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_age: timedelta = MAX_TICK_AGE,
        threshold: float = ALERT_THRESHOLD,
    ):
        self._ticks = PartialLog(
            spark, f"{path}/ticks", _PRICE_POINT_SCHEMA, "event_time"
        )
        self._quotes = PartialLog(
            spark, f"{path}/quotes", _PRICE_POINT_SCHEMA, "event_time"
        )
        self._checks = PartialLog(
            spark,
            f"{path}/checks",
            _QUOTE_CHECK_LOG_SCHEMA,
            "fetched_at",
            _get_latest_checks,
        )
        self._max_age = max_age
        self._threshold = threshold

    def output(self, responses: DataFrame, ticks: DataFrame) -> Output:
        """Return an output that checks a stream of vendor responses against a stream of stored ticks."""
        candles = newest_candle_ticks(classify_responses_without_bars(responses))
        quotes = candles.select(
            "response_id", "symbol", "price", "fetched_at", lit(False)
        )
        events = (
            priced_ticks(ticks)
            .select(*_PRICE_POINT_SCHEMA.names, lit(True).alias("is_tick"))
            .union(quotes)
        )
        return Output(
            "quote_checks",
            events,
            self._write,
            [self._ticks, self._quotes],
            single_pass=True,
        )

    def read(self) -> DataFrame:
        """Return one row per quote, with its matching tick if one has arrived."""
        return self._checks.read().select(*_QUOTE_CHECK_SCHEMA.names)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self._ticks.add_or_divert(batch, col("is_tick"), self._quotes, batch_id)
        periods = self._reached_from(self._ticks.read_batch(batch_id), self._max_age)
        candidates = self._quotes.read_around(periods.select("time")).withColumn(
            "period", self._period("event_time")
        )
        affected_quotes = look_up(
            candidates,
            periods.select("symbol", "period"),
            ["symbol", "period"],
            "left_semi",
            "id",
        )
        pending_quotes = checkpoint_frame(
            affected_quotes.drop("period")
            .unionByName(self._quotes.read_batch(batch_id))
            .distinct()
        )

        ticks = self._ticks.read_around(
            self._reached_from(pending_quotes, -self._max_age).select("time")
        )
        quotes = pending_quotes.select(*_PRICE_POINT_SCHEMA.names).toDF(
            "response_id", "symbol", "quote_price", "fetched_at"
        )
        checks = check_quotes(quotes, ticks, self._max_age, self._threshold)
        self._checks.add(checks.withColumn("checked_in", lit(batch_id)), batch_id)

    def _reached_from(self, events: DataFrame, offset: timedelta) -> DataFrame:
        """Return each symbol's periods covering ``event_time`` to ``event_time + offset``.

        Each period is expanded to include a ``time`` value in every hour it overlaps.
        """
        bounds = events.select(
            "symbol",
            explode(array("event_time", col("event_time") + offset)).alias("time"),
        )
        steps = [
            min(hours * HOUR, self._max_age)
            for hours in range(self._max_age // HOUR + 2)
        ]
        periods = bounds.select(
            "symbol", self._period("time").alias("period")
        ).distinct()
        return periods.withColumn(
            "time", explode(array(*(col("period") + step for step in steps)))
        )

    def _period(self, time_col: str) -> Column:
        return period_start(time_col, self._max_age)


def _get_latest_checks(checks: DataFrame) -> DataFrame:
    return top_rows_per_group(checks, ["response_id"], [desc("checked_in")], 1).drop(
        "row_no"
    )
