"""Directory operations and atomic publishing on any file system that Spark supports."""

import copy
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A path on a Hadoop-compatible file system, used only for metadata operations and small files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_location(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._to_location(child.path)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._location)

    def is_on_local_disk(self) -> bool:
        """Return whether this path is on the local file system, including mounted network shares."""
        return self._system.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def labels(self, key: str) -> list[str]:
        """Return the sorted partition values of the ``key=value`` subdirectories."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._location)
        )
        # Fetch the listing as a single {path,path} string to avoid one Py4J call per entry.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(rf"/{re.escape(key)}=([^/,]*)(?:,|}}$)", listing))

    def read_note(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to this directory. The file must not already exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to this directory. The file must not already exist."""
        stream = self._system.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: "Folder") -> None:
        """Publish this directory atomically by renaming it to ``target``."""
        if target.exists():
            raise FileExistsError(f"Another writer has already published {target.path}")
        # If the parent is missing, HDFS rejects the rename and the local file system falls back to a per-file copy.
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not publish {self.path} as {target.path}")
        logger.info("Published %s", target.path)

    @contextmanager
    def draft(self) -> Iterator["Folder"]:
        """Yield a staging subdirectory that Spark readers ignore. It is deleted on exit unless published."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(staging_dir._location, True)


class OwnedDirectories:
    """Tracks the directories that a writer has published in this run, which are the only ones it may delete."""

    def __init__(self):
        self._folders: dict[str, Folder] = {}

    def publish(
        self, staging_dir: Folder, target: Folder, subdirs: Sequence[str] | None = None
    ) -> None:
        """Publish ``staging_dir`` and track ``target``, or only its ``subdirs`` so they can be deleted individually."""
        staging_dir.publish_as(target)
        for folder in (
            [target] if subdirs is None else [target / subdir for subdir in subdirs]
        ):
            self._folders[folder.path] = folder

    def paths(self) -> set[str]:
        """Return the paths of the currently tracked directories."""
        return set(self._folders)

    def discard(self, path: str) -> None:
        """Delete a tracked directory and stop tracking it."""
        folder = self._folders.pop(path)
        folder._system.delete(folder._location, True)
