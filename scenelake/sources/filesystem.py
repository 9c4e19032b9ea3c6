"""File utilities built on the Hadoop FileSystem API, so they work on every file system that Spark supports."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified Hadoop path. Paths without a scheme resolve against the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(path)
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the path recursively. Intended for temporary files that the caller created."""
        self._system.delete(self._path, True)

    def names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def usage(self) -> tuple[int, int]:
        """Return the number of files at or below the path and their total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._path.toUri().getScheme() == "file":
                # Use a hard link because a local rename would overwrite a file published by a concurrent writer.
                os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
            elif self.exists() or not self._system.rename(temp_path, self._path):
                raise (
                    FileExistsError(str(self))
                    if self.exists()
                    else OSError(f"could not create {self}")
                )
        finally:
            self._system.delete(temp_path, False)
