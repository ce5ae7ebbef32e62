"""Access small metadata files and directory listings on any Hadoop filesystem configured for Spark.

Used only for manifests, file names and finished reports, never for table data.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_match(self, pattern: str) -> Location | None:
        """Return the lexicographically last entry matching the glob ``pattern``, or None."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def fingerprint(self) -> tuple[int, int, int]:
        """Return the modification time, file count and total size, for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return modified_at, summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file; fails if the file exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def copy_to(self, target: Location) -> None:
        """Copy this file; fails if the target exists."""
        hadoop_conf = self._spark._jsc.hadoopConfiguration()
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(self._fs, self._path, target._fs, target._path, False, False, hadoop_conf)

    def rename_if_free(self, target: Location) -> bool:
        """Rename this path to ``target`` unless the target exists. Return whether the rename succeeded."""
        return not target.exists() and self._fs.rename(self._path, target._path)

    def move_without_checksum(self, target: Location) -> None:
        """Move this file without the hidden checksum sidecar that the local filesystem creates."""
        filesystem = (
            self._fs.getRawFileSystem() if self._text.startswith("file:") else self._fs
        )
        if not filesystem.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def new_folder_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def new_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory."""
        folder = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(folder._path)
        return folder
