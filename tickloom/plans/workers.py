"""Distribute the library so that a cluster's Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tickloom.plans.scratch import scratch_path
from tickloom.sources.folders import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "tickloom-workers.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Send the library's modules to the executors, once per application.

    Skipped when the library runs from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            folder = Folder(spark, scratch_path(spark, "library"))
            folder.write_bytes(_ARCHIVE_NAME, _zip_modules())
            sc.addPyFile((folder / _ARCHIVE_NAME).path)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
