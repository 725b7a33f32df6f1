"""Parquet tables that can be updated atomically without a table format.

Spark cannot overwrite a directory that it is reading, and a failed overwrite loses the old rows.
Each write therefore goes to a new directory, and a small manifest then lists the directories that
make up the table. Readers never see a partial write.

    <table>/data/_write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/superseded/<id>/part-*.parquet    delete files: keys and write IDs of rows replaced by merges
    <table>/_versions/<number>.json

A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from cdcmart.session import FILE_LISTING_SETTINGS, defaults
from cdcmart.storage.files import FileSystem
from cdcmart.storage.log import CommitLog

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Compaction interval, in versions. Each compaction covers the appends since the previous one.
COMPACT_EVERY = 64

# The column that identifies which write produced a row.
WRITE_ID_COLUMN = "_write"

# A writer's position in its input: a batch ID, one batch ID per input, or a run timestamp as an ISO string.
Progress = int | list[int] | str
# High-water marks that a writer commits with the data for its next run. Any other writer's write clears them.
HighWaterMarks = dict[str, int | None]


@dataclass(frozen=True)
class Partitioning:
    """A date, integer or boolean partition column, computed by a SQL expression.

    Rows are shuffled by this column before writing to avoid small files. Disable `gather` to skip
    the shuffle when a write has so few partitions that every task can write a file to each. Setting
    `sorted_by` to a key lets selective lookups skip data using Parquet statistics.
    """

    column: str
    expression: str
    gather: bool = True
    sorted_by: str | None = None

    @classmethod
    def by_flag(cls, column: str, condition: str | None = None) -> Partitioning:
        return cls(column, condition or column, gather=False)

    @classmethod
    def by_day(
        cls, time_column: str, column: str = "day", gather: bool = True
    ) -> Partitioning:
        return cls(column, f"CAST({time_column} AS DATE)", gather)

    @classmethod
    def by_period(cls, time_column: str, duration: timedelta) -> Partitioning:
        """Partition by consecutively numbered, fixed-length periods. A micro-batch should span only a few."""
        epoch_seconds = f"CAST({time_column} - TIMESTAMP_NTZ '1970-01-01' AS BIGINT)"
        return cls(
            "period",
            f"floor({epoch_seconds} / {int(duration.total_seconds())})",
            gather=False,
        )

    @classmethod
    def by_id_range(
        cls, key: str, bits: int = 22, num_partitions: int = 1024
    ) -> Partitioning:
        """Partition by ranges of `2 ** bits` IDs, so that changes to recent IDs touch few partitions."""
        return cls(
            "id_range",
            f"CAST(pmod(shiftright({key}, {bits}), {num_partitions}) AS INT)",
            sorted_by=key,
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    progress: Progress | None = None
    marks: HighWaterMarks = field(default_factory=dict)
    superseded: list[str] = field(default_factory=list)
    merge_keys: list[str] = field(default_factory=list)


class ExpiryResult(NamedTuple):
    """The bytes freed by expiring versions, and the obsolete paths left for external cleanup."""

    freed_bytes: int
    left_over: list[str]


class Table:
    """A versioned Parquet table. Writes can record the writer's progress, which makes them idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._files = FileSystem(spark, path)
        self._versions = CommitLog(spark, f"{path}/_versions")
        self._known = _Version()
        self._pinned = False
        self._made: set[str] = set()

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        return self.version > 0

    def has_version(self, version: int) -> bool:
        return self._versions.has(version)

    def at(self, version: int) -> Table:
        """Return a snapshot of the table at `version` for time travel reads."""
        snapshot = copy.copy(self)
        snapshot._known, snapshot._pinned = self._load(version), True
        return snapshot

    @property
    def progress(self) -> Progress | None:
        """The latest progress recorded by a write."""
        return self._current().progress

    @property
    def marks(self) -> HighWaterMarks:
        return self._current().marks

    @property
    def merge_keys(self) -> list[str]:
        return self._current().merge_keys

    @property
    def schema(self) -> StructType:
        if (schema_json := self._current().schema) is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return StructType.fromJson(schema_json)

    def has_applied(self, progress: Progress | None) -> bool:
        """Return whether the input up to `progress` has already been committed."""
        committed_progress = self.progress
        return (
            progress is not None
            and committed_progress is not None
            and progress <= committed_progress
        )

    def folders(
        self, after: int = 0, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the active directories under `data`, optionally only those written `after` a version."""
        previous_folders = set(self._load(after).folders)
        new_folders = [
            folder
            for folder in self._current().folders
            if folder not in previous_folders
        ]
        return [
            folder
            for folder in new_folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def superseded_folders(self) -> list[str]:
        return self._current().superseded

    def partitions(self, after: int = 0) -> list[str]:
        """Return the partition values as sorted strings, optionally only those with files written `after` a version."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.folders(after)}
        )

    def read(
        self, partitions: Collection[str] | None = None, after: int = 0
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions` or to rows written `after` a version.

        Later writes don't affect the result. Rows compacted by `tidy` count as newly written.
        """
        return self.read_with_origin(partitions, after).drop(WRITE_ID_COLUMN)

    def read_with_origin(
        self, partitions: Collection[str] | None = None, after: int = 0
    ) -> DataFrame:
        """Like `read`, but include the write ID that `supersede` uses to distinguish a key's old and new rows."""
        snapshot = self.at(self.version)
        data_dir = f"{self.path}/data"
        schema = snapshot.schema.add(WRITE_ID_COLUMN, "string")
        if not (
            paths := [
                f"{data_dir}/{folder}" for folder in snapshot.folders(after, partitions)
            ]
        ):
            return create_empty_df(self.spark, schema)
        with defaults(self.spark, FILE_LISTING_SETTINGS):
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", data_dir)
                .parquet(*paths)
            )
            if snapshot.superseded_folders():
                rows = rows.join(
                    snapshot._superseded_rows(),
                    [*snapshot.merge_keys, WRITE_ID_COLUMN],
                    "left_anti",
                )
        return rows.selectExpr(*schema.names)

    def stacked_with(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Return the union of the table's existing rows, if any, and `rows`."""
        return (
            self.read(partitions).unionByName(rows, allowMissingColumns=True)
            if self.exists()
            else rows
        )

    def append(self, rows: DataFrame, progress: Progress | None = None) -> Table:
        return (
            self
            if self.has_applied(progress)
            else self.tidy().write(rows, replacing=(), progress=progress)
        )

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> Table:
        return self if self.has_applied(progress) else self.rebuild(rows, progress)

    def rebuild(self, rows: DataFrame, progress: Progress | None) -> Table:
        """Overwrite all rows and set the progress, even to an earlier position."""
        return self._commit(rows, self.folders(), progress, marks={}, superseded=[])

    def write(
        self,
        rows: DataFrame,
        replacing: Collection[str],
        progress: Progress | None = None,
        marks: HighWaterMarks | None = None,
    ) -> Table:
        """Atomically drop the partitions in `replacing` and append `rows`.

        The table adopts the schema of `rows`; columns missing from older files are read as null.
        The write is skipped if its `progress` has already been applied.
        """
        if self.has_applied(progress):
            return self
        return self._commit(
            rows, self.folders(partitions=replacing), progress, marks=marks or {}
        )

    def supersede(
        self,
        old_rows: DataFrame | None,
        keys: Sequence[str],
        rows: DataFrame,
        progress: Progress | None,
        marks: HighWaterMarks,
    ) -> Table:
        """Atomically append `rows` and mark `old_rows` as deleted (merge-on-read).

        `old_rows` must contain every row that `read_with_origin` returns for the keys being replaced.
        """
        superseded = self.superseded_folders()
        if superseded and list(keys) != self.merge_keys:
            raise ValueError(
                f"{self.path} is merged on {self.merge_keys}; fold it before changing its keys"
            )
        if old_rows is not None:
            superseded = [*superseded, str(uuid.uuid4())]
            delete_file_columns = dict.fromkeys(
                [
                    *keys,
                    WRITE_ID_COLUMN,
                    self.partitioning.column if self.partitioning else WRITE_ID_COLUMN,
                ]
            )
            old_rows.select(*delete_file_columns).write.parquet(
                f"{self.path}/superseded/{superseded[-1]}"
            )
        rows = self.stacked_with(rows, partitions=())
        return self._commit(
            rows,
            (),
            progress,
            marks=marks,
            superseded=superseded,
            merge_keys=list(keys),
        )

    def fold(self) -> Table:
        """Purge superseded rows by rewriting their partitions, so that readers can skip the anti join."""
        if not self.superseded_folders():
            return self
        partitions = None
        if self.partitioning:
            partition_values = (
                self._superseded_rows()
                .select(col(self.partitioning.column).cast("string"))
                .distinct()
            )
            partitions = {
                value or NULL_PARTITION for (value,) in partition_values.collect()
            }
        return self._commit(
            self.read(partitions),
            self.folders(partitions=partitions),
            None,
            superseded=[],
        )

    def tidy(self) -> Table:
        """Periodically compact recent writes and purge superseded rows to limit the file count."""
        if (self.version + 1) % COMPACT_EVERY == 0:
            base_version = max(
                self.version + 1 - COMPACT_EVERY,
                0 if self.has_version(1) else self._versions.numbers()[0],
            )
            self._commit(
                self.read(after=base_version), self.folders(after=base_version), None
            )
        return self.fold() if len(self.superseded_folders()) >= COMPACT_EVERY else self

    def expire(self, before: int) -> ExpiryResult:
        """Expire versions older than `before`, along with the directories that only they reference.

        Only paths written by this instance are deleted. The rest are returned for external cleanup.
        Manifests are deleted last, so that an interrupted expiry can be retried.
        """
        versions, before = self._versions.numbers(), min(before, self.version)
        expired_versions = [version for version in versions if version < before]
        unreferenced_paths = self._paths(
            map(self._load, expired_versions)
        ) - self._paths(map(self._load, versions[len(expired_versions) :]))
        paths = [
            path
            for path in (
                *sorted(unreferenced_paths),
                *map(self._versions.path, expired_versions),
            )
            if self._files.exists(path)
        ]
        owned_paths = [path for path in paths if path in self._made]
        if len(owned_paths) < len(paths):
            owned_paths = [path for path in owned_paths if path in unreferenced_paths]
        return ExpiryResult(
            sum(map(self._files.remove_own, owned_paths)),
            [path for path in paths if path not in owned_paths],
        )

    def forget_past(self) -> list[str]:
        """Expire all earlier versions. Return their undeleted paths and any directories orphaned by failed writes."""
        remaining_paths = self.expire(self.version).left_over
        data_dir = f"{self.path}/data"
        referenced_folders = {
            folder.partition("/")[0]
            for version in self._versions.numbers()
            for folder in self._load(version).folders
        }
        orphan_paths = (
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir, hidden=True)
            if name not in referenced_folders
        )
        failed_write_paths = (
            path
            for path in orphan_paths
            if self._files.names(path) or self._files.exists(f"{path}/_temporary")
        )
        return [*remaining_paths, *failed_write_paths]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows if the partitioning requires it."""
        if not (partitioning := self.partitioning):
            return rows
        rows = rows.withColumn(partitioning.column, expr(partitioning.expression))
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows = (
            rows.hint("rebalance", partitioning.column) if partitioning.gather else rows
        )
        return (
            rows.sortWithinPartitions(partitioning.column, partitioning.sorted_by)
            if partitioning.sorted_by
            else rows
        )

    def _commit(
        self,
        rows: DataFrame,
        removed_folders: Collection[str],
        progress: Progress | None,
        **manifest_updates: Any,
    ) -> Table:
        old_manifest = self._current()
        rows = self._arranged(rows)
        new_manifest = replace(
            old_manifest,
            number=old_manifest.number + 1,
            folders=sorted(set(old_manifest.folders).difference(removed_folders))
            + self._write_folders(rows),
            schema=rows.schema.jsonValue(),
            progress=old_manifest.progress if progress is None else progress,
            **manifest_updates,
        )
        self._versions.write(new_manifest.number, asdict(new_manifest))
        self._made |= (self._paths([new_manifest]) - self._paths([old_manifest])) | {
            self._versions.path(new_manifest.number)
        }
        self._known = new_manifest
        return self

    def _write_folders(self, rows: DataFrame) -> list[str]:
        folder = f"{WRITE_ID_COLUMN}={uuid.uuid4()}"
        path = f"{self.path}/data/{folder}"
        if not self.partitioning:
            rows.write.parquet(path)
            return [folder]
        rows.write.partitionBy(self.partitioning.column).parquet(path)
        return [f"{folder}/{name}" for name in self._files.names(path)]

    def _superseded_rows(self) -> DataFrame:
        paths = [
            f"{self.path}/superseded/{folder}" for folder in self.superseded_folders()
        ]
        return self.spark.read.schema(
            self.schema.add(WRITE_ID_COLUMN, "string")
        ).parquet(*paths)

    def _paths(self, manifests: Iterable[_Version]) -> set[str]:
        return {
            f"{self.path}/{parent}/{folder}"
            for manifest in manifests
            for parent, folders in (
                ("data", manifest.folders),
                ("superseded", manifest.superseded),
            )
            for folder in folders
        }

    def _load(self, version: int) -> _Version:
        if (cached_manifest := self._known).number == version:
            return cached_manifest
        return _Version(**self._versions.read(version)) if version else _Version()

    def _current(self) -> _Version:
        if not self._pinned:
            self._known = self._load(self._versions.last())
        return self._known


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(*(lit(None).cast(c.dataType).alias(c.name) for c in schema))
    )


def _parse_partition_value(folder: str) -> str:
    """Return the partition value from a directory name, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]
