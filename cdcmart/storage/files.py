"""Basic file operations on any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system of `root` for listings, renames and small text files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in Spark's file listings."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, folder: str, hidden: bool = False) -> list[str]:
        """Return a directory's sorted entry names, or [] if it is missing. Set `hidden` to include hidden entries."""
        if not self.exists(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(
            name for name in entry_names if hidden or not name.startswith(("_", "."))
        )

    def remove_own(self, path: str) -> int:
        """Delete a file or directory that the caller created in this run and return the bytes freed."""
        size_bytes = self._system.getContentSummary(self._path(path)).getLength()
        self._system.delete(self._path(path), True)
        return size_bytes

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path. On exit, delete it along with any unpublished contents."""
        staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    def publish(self, source: str, target: str) -> bool:
        """Rename a completed file or directory to `target`. If `target` exists, do nothing and return False."""
        if self.exists(target):
            return False
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")
        return True

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.publish(staging_path, path)
