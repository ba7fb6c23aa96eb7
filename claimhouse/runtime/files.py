"""Hadoop FileSystem helpers for file operations other than table I/O."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use by other processes."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = HadoopPath(self._spark, f"{self._location}.{uuid4().hex}.draft")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            self._files.delete(temp_file._path, False)
            raise FileExistsError(self._location)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a unique subdirectory path without creating the directory."""
        return ManagedFolder(self._spark, self._location, prefix)


class ManagedFolder(HadoopPath):
    """A directory with a unique random name. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the Spark application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
