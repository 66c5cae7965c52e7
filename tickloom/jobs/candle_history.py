"""Candle history table, built incrementally from overlapping loads of vendor responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import utc_date
from tickloom.operators.candles import classify_responses
from tickloom.operators.vendor_health import (
    extract_bar_observations,
    candle_history,
    merge_candles,
)
from tickloom.plans.scratch import checkpoint_frame
from tickloom.schemas import (
    BOOLEAN,
    INT,
    LONG,
    PRICE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tickloom.sources.logs import AppendLog
from tickloom.sources.versioned import LoadId, VersionedTable

_OBSERVATION_SCHEMA = build_schema(
    symbol=STRING,
    bar_time=TIMESTAMP_NTZ,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    volume=INT,
    response_id=LONG,
)
_CANDLE_SCHEMA = build_schema(_OBSERVATION_SCHEMA, sightings=LONG, revised=BOOLEAN)


class CandleHistory:
    """A table with one row per symbol and bar time, holding the values from the latest response.

    Bars from new responses are appended to a log, whose batches are then merged into the table.
    The log tracks ingested responses and the table tracks applied batches, so loads can safely
    overlap, repeat, arrive out of order or be interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sightings = AppendLog(spark, f"{path}/sightings", _OBSERVATION_SCHEMA)
        self._candles = VersionedTable(
            spark, f"{path}/candles", _CANDLE_SCHEMA, utc_date("bar_time")
        )

    def load(self, responses: DataFrame) -> None:
        """Upsert bars from responses that have not already been loaded."""
        self._sightings.append(
            extract_bar_observations(classify_responses(self._unseen(responses)))
        )
        last_merged_batch_id = self._candles.last_applied("sightings")
        for batch_id in self._sightings.batch_ids():
            if batch_id > last_merged_batch_id:
                self._candles.merge(
                    candle_history(self._sightings.read(batch_id)),
                    lambda stored, new: merge_candles(stored.unionByName(new)),
                    LoadId("sightings", batch_id),
                )

    def read(self) -> DataFrame:
        """Return the current candles."""
        return self._candles.read()

    def _unseen(self, responses: DataFrame) -> DataFrame:
        """Drop already loaded responses. Check ids first so the large bodies are joined only if duplicates exist."""
        loaded_ids = self._sightings.read().select("response_id").distinct()
        duplicate_ids = checkpoint_frame(
            responses.select("response_id").join(loaded_ids, "response_id", "left_semi")
        )
        return (
            responses
            if duplicate_ids.isEmpty()
            else responses.join(duplicate_ids, "response_id", "left_anti")
        )
