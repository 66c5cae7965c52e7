"""Start, monitor and stop a job's streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans.scratch import cached
from tickloom.session import configured, is_local_mode
from tickloom.sources.folders import Folder

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.05
_STATUS_CHECK_SECONDS = 2
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# By default, Spark filters late rows using the previous batch's watermark to support chained stateful
# operators. These jobs have at most one, so they use the current watermark, computed from all earlier batches.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# Decoding is expensive per stored byte, so even a small batch is worth splitting across all cores. File
# sources read this setting from the caller's session on every batch.
_SMALL_SPLITS_CONF = {"spark.sql.files.openCostInBytes": "256k"}
# On a local disk, the default checkpoint file manager spawns about ten processes per committed file.
_FS_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a job.

    Args:
        checkpoints: A shared directory for offsets and state, with one subdirectory per output.
        interval: The trigger interval, such as ``"10 seconds"``, for a job that runs until it is
            stopped. If omitted, the job processes all available data and terminates.
    """

    checkpoints: str
    interval: str | None = None


class IdempotentSink(Protocol):
    """A table or topic that skips batch ids it has already committed."""

    def has_batches(self) -> bool:
        """Return whether any batch has been committed."""


@dataclass(frozen=True)
class Output:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    Args:
        write: Called with each batch and its id. The same batch may be replayed after a failure.
        targets: The sinks that ``write`` writes to. Batch ids restart at 0 with a new checkpoint, so starting
            without one fails if a sink already has batches, as it would skip the new ones as duplicates.
        single_pass: Set if ``write`` reads each batch at most once (exactly once for a stateful query)
            and handles empty batches. Otherwise, each batch is cached and empty batches are skipped.
        defaults: Spark config defaults for this query, applied unless already set in the session.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    targets: Sequence[IdempotentSink]
    mode: str = "append"
    single_pass: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RunningJob:
    """A handle to a job's streaming queries."""

    queries: list[StreamingQuery]

    def wait(self, until: Callable[[], bool] = lambda: False) -> bool:
        """Block until all queries terminate or ``until()`` is true, and return whether they all terminated.

        Raises the exception of the first query that fails.
        """
        active_queries, last_check_time = self.queries, time.monotonic()
        while active_queries := [
            query
            for query in active_queries
            if not query.awaitTermination(_POLL_SECONDS)
        ]:
            if time.monotonic() - last_check_time > _STATUS_CHECK_SECONDS:
                if until():
                    return False
                last_check_time = time.monotonic()
        return True

    def catch_up(self) -> None:
        """Block until each query, in order, has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()


@contextmanager
def started_job(settings: StreamSettings, *outputs: Output) -> Iterator[RunningJob]:
    """Run one query per output within a ``with`` block, resuming each from its checkpoint if one exists.

    All queries are stopped on exit, including on error. An interrupted batch is replayed after a restart.
    """
    spark = outputs[0].rows.sparkSession
    job = RunningJob([])
    with configured(
        spark, _filter_unset_conf(spark, _SMALL_SPLITS_CONF)
    ), ExitStack() as stack:
        for output in outputs:
            job.queries.append(_start_query(settings, output))
            stack.callback(job.queries[-1].stop)
        yield job


def run_job(settings: StreamSettings, *outputs: Output) -> None:
    """Run a job until it terminates.

    Without a trigger interval, outputs run sequentially so that each can read what earlier ones wrote.
    """
    stages = [outputs] if settings.interval else [[output] for output in outputs]
    for stage in stages:
        with started_job(settings, *stage) as job:
            job.wait()


def _write_batch(output: Output, batch: DataFrame, batch_id: int) -> None:
    start_time = time.monotonic()
    if output.single_pass:
        output.write(batch, batch_id)
    else:
        # Stateful queries disable AQE, but the stateless writes benefit from it, so restore the caller's setting.
        caller_conf = {
            _AQE_ENABLED_KEY: output.rows.sparkSession.conf.get(_AQE_ENABLED_KEY)
        }
        with cached(batch) as cached_batch, configured(batch.sparkSession, caller_conf):
            # count() evaluates every partition once, which a stateful query needs to commit its state.
            if cached_batch.count():
                output.write(cached_batch, batch_id)
    logger.info(
        "%s: batch %d took %.1f s", output.name, batch_id, time.monotonic() - start_time
    )


def _start_query(settings: StreamSettings, output: Output) -> StreamingQuery:
    spark = output.rows.sparkSession
    checkpoint = Folder(spark, settings.checkpoints) / output.name
    if not checkpoint.exists() and any(sink.has_batches() for sink in output.targets):
        raise ValueError(
            f"{output.name} has stored batches, but their checkpoint is not at {checkpoint.path}"
        )
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    write_batch = partial(_write_batch, output)
    writer = (
        output.rows.writeStream.outputMode(output.mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    # A query copies the session config when it starts.
    with configured(
        spark,
        _filter_unset_conf(spark, {**_engine_defaults(checkpoint), **output.defaults})
        | _EAGER_WATERMARK_CONF,
    ):
        return writer.start(checkpointLocation=checkpoint.path)


def _engine_defaults(checkpoint: Folder) -> dict[str, str]:
    defaults, sc = {}, checkpoint.spark.sparkContext
    if is_local_mode(checkpoint.spark):
        # In local mode, the overhead of Spark's default 200 state partitions would far outweigh the actual work.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    if checkpoint.is_on_local_disk():
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    return defaults


def _filter_unset_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
