"""Small-file I/O on the session's configured storage (HDFS, object store or local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopStorage:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's entries."""
        statuses = self._files.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(f"Another writer published {path} first")
