"""Materialise intermediate results in the shared checkpoint directory, where they survive executor loss."""

import atexit
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import configured, is_local_mode
from tickloom.sources.folders import Folder

# A row group cannot be split across tasks. Ticks compress so well that Parquet's default row group size would
# assign millions of them to a single task.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": "50000"}
# By default a cached plan's shuffle partitions are not coalesced, so writing it creates one small file per partition.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if shared_dir is not None:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(shared_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(_temporary_folder())
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tickloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


class ScratchFolder(Folder):
    """A unique directory under the checkpoint root, for an intermediate result that is later superseded."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, scratch_path(spark, label))

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``frame`` and return the checkpointed DataFrame."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stage_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialise like :func:`checkpoint_frame`, but as Parquet, so repeated scans of large data can prune columns."""
    path = scratch_path(frame.sparkSession, "staged")
    frame.write.options(**SPLITTABLE_PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost cached partitions are recomputed."""
    with configured(frame.sparkSession, _ADAPTIVE_CACHE_CONF):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
