"""A commit log of small numbered records, such as table versions or landed batch metadata."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from cdcmart.storage.files import FileSystem


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same version."""


class CommitLog:
    """A directory of atomically written JSON files, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._files = FileSystem(spark, folder)
        self._seen = 0

    def path(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"

    def has(self, version: int) -> bool:
        return self._files.exists(self.path(version))

    def read(self, version: int) -> dict:
        return json.loads(self._files.read_text(self.path(version)))

    def numbers(self) -> list[int]:
        """List the directory and return the unexpired version numbers."""
        return [
            int(name.removesuffix(".json")) for name in self._files.names(self.folder)
        ]

    def last(self) -> int:
        """Return the latest version, or 0 if the log is empty. Exponential search keeps this cheap for long logs."""
        version = self._seen or (1 if self.has(1) else max(self.numbers(), default=0))
        step = 1
        while version and step:
            version, step = (
                (version + step, step * 2)
                if self.has(version + step)
                else (version, step // 2)
            )
        self._seen = version
        return version

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        return self.read(version) if (version := self.last()) else {}

    def after(self, version: int) -> list[dict]:
        """Return the records committed after `version`, in order."""
        return [
            self.read(later_version)
            for later_version in range(max(version, 0) + 1, self.last() + 1)
        ]

    def write(self, version: int, record: dict) -> None:
        if not self._files.publish_text(self.path(version), json.dumps(record)):
            raise ConcurrentWriteError(self.folder)

    def append(self, record: dict) -> None:
        self.write(self.last() + 1, record)
