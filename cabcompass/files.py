"""Directory utilities for any file system Spark supports: local, HDFS or an object store."""

import re
import uuid

from pyspark.sql import SparkSession

# Entries Spark writes to a dataset directory: part files, partition directories, markers, checksums, staging output.
_DATASET_ENTRY_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")


class Folder:
    """A file system path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of the session's default file system."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def require_replaceable(self) -> None:
        """Raise `FileExistsError` if the directory has non-dataset entries and no `_SUCCESS` marker.

        Spark's overwrite mode clears the target directory, so a wrong path could delete unrelated files.
        """
        if (self / "_SUCCESS").exists():
            return
        unexpected_entries = [
            name for name in self.names() if not _DATASET_ENTRY_PATTERN.fullmatch(name)
        ]
        if unexpected_entries:
            raise FileExistsError(
                f"will not replace {self.uri}: {unexpected_entries[0]} is not part of a dataset"
            )

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def write(self, name: str, content: bytes = b"") -> None:
        """Create or overwrite a small file in the directory."""
        stream = self._file_system.create((self / name)._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


class CompletionLog:
    """A durable log of completed steps, with one empty marker file written after each step's output."""

    def __init__(self, spark: SparkSession, uri: str):
        self._folder = Folder(spark, uri)

    def entries(self) -> list[str]:
        return [
            name for name in self._folder.names() if not name.startswith((".", "_"))
        ]

    def record(self, entry: str) -> None:
        self._folder.write(entry)
