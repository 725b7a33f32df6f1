"""Landing zone that stores CDC row images as date-partitioned Parquet, with one directory tree per table.

    <root>/<table>/date=YYYY-MM-DD/batch=<name>/     full row images as VARIANT
    <root>/unreadable/date=YYYY-MM-DD/batch=<name>/  malformed messages, with raw bytes and failure reason
    <root>/_batches/, <root>/_backfills/             commit logs, one numbered entry per completed batch
    <root>/_progress/                                streaming checkpoint

Each batch is written to a hidden staging directory and renamed into place, so readers never see partial
files. Output directories are named after the batch, so a replay after a crash finds them and is idempotent.
The commit entry lists these directories, so loaders can find the batch without listing date partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, to_variant_object, when
from pyspark.sql.streaming import StreamingQuery

from cdcmart.functions.times import at, day_of, format_time
from cdcmart.ingest.messages import (
    UNREADABLE_REASONS,
    extract_bare_images,
    classify_messages,
    deduplicate_messages,
)
from cdcmart.operators.latest import union_by_name
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import FEED_ORDER, TABLES, Field, FieldKind, SourceTable
from cdcmart.storage.files import FileSystem
from cdcmart.storage.log import CommitLog
from cdcmart.streaming.runner import start_stream

logger = logging.getLogger(__name__)

POSITION_SCHEMA = "broker_time timestamp_ntz, msg_partition int, msg_offset bigint"
UNREADABLE_FOLDER = "unreadable"
DEFAULT_FILE_ROWS = 1_000_000

_FOLDERS = (*(table.name for table in TABLES), UNREADABLE_FOLDER)

# Called with each batch's name and row counts per directory, before the stream commits the batch to its checkpoint.
BatchListener = Callable[[str, dict[str, int]], None]


def log_batch(name: str, counts: dict[str, int]) -> None:
    level = logging.WARNING if counts.get(UNREADABLE_FOLDER) else logging.INFO
    logger.log(level, "landed batch %s: %s", name, counts)


def get_receipt_logs(spark: SparkSession, root: str) -> tuple[CommitLog, CommitLog]:
    """Return the commit logs for streaming batches and for backfills (extracts, corrections and recoveries).

    Each entry records the batch's `name`, its row `counts` and the `paths` it added.
    """
    return CommitLog(spark, f"{root}/_batches"), CommitLog(spark, f"{root}/_backfills")


class Landing:
    """A landing zone at `root` with at most `batch_rows` row images per file.

    Images without a `payload` wrapper are landed only if `bare_envelopes` is set. Delete events are always skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_rows: int = DEFAULT_FILE_ROWS,
        bare_envelopes: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.batch_rows = batch_rows
        self.bare_envelopes = bare_envelopes
        self._files = FileSystem(spark, root)
        self._batches, self._backfills = get_receipt_logs(spark, root)
        for folder in (self._batches.folder, *(f"{root}/{name}" for name in _FOLDERS)):
            self._files.make_folder(folder)

    def start(
        self,
        feed_df: DataFrame,
        *,
        every: str | None = None,
        run_no: int | None = None,
        on_batch: BatchListener = log_batch,
    ) -> StreamingQuery:
        """Land a message stream, resuming from the checkpoint and tagging rows with `run_no`.

        No rows are buffered between batches, so stopping leaves no consumed rows unwritten.
        """
        is_unreadable = col("reason").isin(*UNREADABLE_REASONS)
        landing_df = (
            classify_messages(feed_df, self.bare_envelopes)
            .where(col("reason").isNull() | is_unreadable)
            .select(
                when(is_unreadable, UNREADABLE_FOLDER)
                .otherwise(col("source_table"))
                .alias("folder"),
                day_of("broker_time").alias("date"),
                "image",
                *FEED_ORDER,
                lit(run_no).cast("int").alias("run_no"),
                when(is_unreadable, struct("topic", "reason", "msg_value")).alias(
                    "problem"
                ),
            )
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Only the latest batch can be replayed.
            commits = self._batches.after(self._batches.last() - 1)
            on_batch(
                str(batch_id),
                self._write(batch_df, str(batch_id), self._batches, commits),
            )

        return start_stream(landing_df, f"{self.root}/_progress", write_batch, every)

    def seed(
        self,
        extracts: Mapping[SourceTable, DataFrame],
        extracted_at: datetime,
        batch_prefix: str = "extract",
    ) -> dict[str, int]:
        """Land a database extract as CDC row images. Idempotent per `batch_prefix` and `extracted_at`.

        Rows use `extracted_at` as their broker time, so they supersede earlier changes but not later ones.
        """
        landing_df = union_by_name(
            extract_df.select(
                lit(table.name).alias("folder"),
                lit(extracted_at.date()).alias("date"),
                to_variant_object(
                    struct(*map(_cast_to_image_type, table.fields))
                ).alias("image"),
                at(extracted_at).alias("broker_time"),
            )
            for table, extract_df in extracts.items()
        )
        return self._write(
            landing_df,
            f"{batch_prefix}-{extracted_at:%Y%m%dT%H%M%S}",
            self._backfills,
            self._backfills.after(0),
        )

    def recover(self, feed_df: DataFrame) -> DataFrame:
        """Backfill and return recorded row images that were skipped for a missing payload wrapper.

        Each image keeps its original date and feed position. Previously landed images are excluded.
        """
        commits = self._backfills.after(0)
        batch_name = f"recovered-{sum(commit['name'].startswith('recovered-') for commit in commits)}"
        landed_df = self.images().where(col("batch") != batch_name)
        missing_df = deduplicate_messages(extract_bare_images(feed_df)).join(
            landed_df, ["source_table", *FEED_ORDER], "left_anti"
        )
        backfill_df = missing_df.withColumns(
            {"folder": col("source_table"), "date": day_of("broker_time")}
        )
        landing_df = backfill_df.select("folder", "date", "image", *FEED_ORDER)
        self._write(landing_df, batch_name, self._backfills, commits)
        return self.images().where(col("batch") == batch_name)

    def images(self) -> DataFrame:
        """Return every landed row image with its `source_table`, `landing_date`, feed position and `run_no`."""
        return union_by_name(
            self._read(table.name, "image variant").withColumn(
                "source_table", lit(table.name)
            )
            for table in TABLES
        )

    def unreadable(self) -> DataFrame:
        """Return malformed messages with their `topic`, `reason` and raw bytes."""
        error_ddl = "problem struct<topic: string, reason: string, msg_value: binary>"
        return self._read(UNREADABLE_FOLDER, error_ddl).select("problem.*", *FEED_ORDER)

    def _read(self, folder: str, content_ddl: str) -> DataFrame:
        schema = (
            f"{content_ddl}, {POSITION_SCHEMA}, run_no int, date date, batch string"
        )
        df = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        return df.withColumnRenamed("date", "landing_date")

    def _write(
        self, df: DataFrame, name: str, commit_log: CommitLog, commits: list[dict]
    ) -> dict[str, int]:
        """Write a batch partitioned by `folder` and `date` unless already committed. Return row counts per `folder`."""
        if matching_commits := [commit for commit in commits if commit["name"] == name]:
            return matching_commits[0]["counts"]
        fs, observation = self._files, Observation()
        rebalanced_df = df.hint("rebalance", "folder", "date")
        observed_df = rebalanced_df.observe(
            observation, *(count_if(col("folder") == f).alias(f) for f in _FOLDERS)
        )
        with fs.draft_folder(self.root) as staging_dir:

            def publish_partition(folder: str, date_dir: str) -> str:
                fs.publish(
                    f"{staging_dir}/folder={folder}/{date_dir}",
                    f"{self.root}/{folder}/{date_dir}/batch={name}",
                )
                return f"{folder}/{date_dir}/batch={name}"

            observed_df.write.option("maxRecordsPerFile", self.batch_rows).partitionBy(
                "folder", "date"
            ).parquet(staging_dir)
            publish_tasks = [
                partial(publish_partition, f, date_dir)
                for f in _FOLDERS
                for date_dir in fs.names(f"{staging_dir}/folder={f}")
            ]
            paths = run_in_parallel(self.spark, publish_tasks)
        counts = {folder: count for folder, count in observation.get.items() if count}
        if counts:
            commit_log.append({"name": name, "counts": counts, "paths": paths})
        return counts


def _cast_to_image_type(field: Field) -> Column:
    if field.kind is FieldKind.TIME:
        return format_time(field.name).alias(field.name)
    return col(field.name).cast(field.kind.image_type).alias(field.name)


def write_flat(
    landed: DataFrame, folder: str, file_rows: int = DEFAULT_FILE_ROWS
) -> None:
    """Append flat landed rows unchanged to a table's directory, partitioned by the date of `landed_at`."""
    partitioned_df = landed.withColumn("date", day_of("landed_at")).hint(
        "rebalance", "date"
    )
    partitioned_df.write.mode("append").option(
        "maxRecordsPerFile", file_rows
    ).partitionBy("date").parquet(folder)


def write_landing_files(
    spark: SparkSession, landed: Mapping[SourceTable, DataFrame], landing_root: str
) -> None:
    """Append each table's flat landed rows to its landing directory."""
    run_in_parallel(
        spark,
        [
            partial(write_flat, df, f"{landing_root}/{table.name}")
            for table, df in landed.items()
        ],
    )
