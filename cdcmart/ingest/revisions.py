"""Replace landed files with revised copies without affecting date partitioning or incremental loads.

A revision is published atomically next to its original as `revision-<number>-<original name>`.
For each original file, the highest-numbered revision is current and supersedes the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, md5, regexp_extract, regexp_replace, zeroifnull
from pyspark.sql.types import StructType

from cdcmart.ingest.drift import list_files, read_files
from cdcmart.ingest.landing import write_flat
from cdcmart.operators.latest import latest_per_key
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import SourceTable
from cdcmart.storage.files import FileSystem

_REVISION_PATTERN = r"/revision-(\d+)-(?=[^/]+$)"


def original_path(path_column: str) -> Column:
    """Return the original file's path by stripping the revision prefix, if any."""
    return regexp_replace(path_column, _REVISION_PATTERN, "/")


def get_latest_revisions(files_df: DataFrame) -> DataFrame:
    """Return the latest revision of each file in `path`, adding `original` and `revision` columns."""
    revision = zeroifnull(regexp_extract("path", _REVISION_PATTERN, 1).try_cast("int"))
    revisions_df = files_df.withColumns(
        {"original": original_path("path"), "revision": revision}
    )
    return latest_per_key(revisions_df, ["original"], ["revision"])


class LandedFiles:
    """Manages one table's files in the landing zone at `root`."""

    def __init__(self, spark: SparkSession, root: str, table: SourceTable) -> None:
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self._folder = self._files.qualified(f"{root}/{table.name}")
        self._made: set[str] = set()
        self._files.make_folder(self._folder)

    def add(self, landed_df: DataFrame) -> None:
        """Write flat rows to the landing zone, partitioned by the date of `landed_at`."""
        with self._files.draft_folder(self.root) as temp_dir:

            def publish_partition(partition: str) -> None:
                for name in self._files.names(f"{temp_dir}/{partition}"):
                    self._publish(
                        f"{temp_dir}/{partition}/{name}",
                        f"{self._folder}/{partition}/{name}",
                    )

            write_flat(landed_df, temp_dir)
            run_in_parallel(
                self.spark,
                [
                    partial(publish_partition, partition)
                    for partition in self._files.names(temp_dir)
                ],
            )

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest revision of each file, including each row's `source_file`."""
        outdated_df = self._outdated().select(col("uri").alias("source_file"))
        return read_files(self.spark, [self._folder], schema).join(
            outdated_df, "source_file", "left_anti"
        )

    def revise(
        self, matched_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write a new revision of each file in `matched_df`, applying `transform` to all its rows and columns.

        `matched_df` must come from `read`. Only the affected file names are collected to the driver.
        """
        affected_df = matched_df.select(col("source_file").alias("uri")).distinct()
        files = (
            get_latest_revisions(self._listed())
            .join(affected_df, "uri")
            .withColumn("digest", md5("uri"))
            .collect()
        )
        if not files:
            return
        revised_df = transform(
            read_files(
                self.spark, [file.path for file in files], None, mergeSchema=True
            )
        )
        revised_df = revised_df.withColumn(
            "source_file", md5("source_file")
        ).repartition("source_file")
        with self._files.draft_folder(self.root) as temp_dir:

            def publish_revision(file: Row) -> None:
                [part_file] = self._files.names(
                    partition_dir := f"{temp_dir}/source_file={file.digest}"
                )
                parent_dir, _, name = file.original.rpartition("/")
                self._publish(
                    f"{partition_dir}/{part_file}",
                    f"{parent_dir}/revision-{file.revision + 1}-{name}",
                )

            revised_df.write.option("maxRecordsPerFile", 0).partitionBy(
                "source_file"
            ).parquet(temp_dir)
            run_in_parallel(
                self.spark, [partial(publish_revision, file) for file in files]
            )

    def expire(self) -> list[str]:
        """Delete outdated files written by this instance and return the other outdated paths for external cleanup."""
        outdated_paths = {row.path for row in self._outdated().collect()}
        for path in self._made & outdated_paths:
            self._files.remove_own(path)
        return sorted(outdated_paths - self._made)

    def _publish(self, temp_path: str, target_path: str) -> None:
        if self._files.publish(temp_path, target_path):
            self._made.add(target_path)

    def _listed(self) -> DataFrame:
        return list_files(self.spark, [self._folder]).select("path", "uri")

    def _outdated(self) -> DataFrame:
        files_df = self._listed()
        return files_df.join(get_latest_revisions(files_df), "path", "left_anti")
