"""Compact landing files and the message log while preserving their logical content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from cdcmart.ingest.landing import DEFAULT_FILE_ROWS, write_flat
from cdcmart.operators.latest import latest_per_key, deduplicate_by_key
from cdcmart.schema import FEED_ORDER
from cdcmart.session import FILE_LISTING_SETTINGS, defaults
from cdcmart.storage.files import FileSystem


def compact_landed(
    landed_df: DataFrame, output_dir: str, file_rows: int = DEFAULT_FILE_ROWS
) -> DataFrame:
    """Deduplicate landed rows, write them to a new date-partitioned `output_dir` and read them back.

    Each partition is compacted into files of up to `file_rows` rows. The source files are untouched and
    the output directory is published only when complete, so a failure causes no data loss.
    """
    spark = landed_df.sparkSession
    fs = FileSystem(spark, output_dir)
    with fs.draft_folder(output_dir.rpartition("/")[0]) as staging_dir:
        write_flat(
            deduplicate_by_key(landed_df, ["change_pos"]), staging_dir, file_rows
        )
        if not fs.publish(staging_dir, output_dir):
            raise FileExistsError(output_dir)
    with defaults(spark, FILE_LISTING_SETTINGS):
        return spark.read.schema(
            f"{landed_df.drop('date').schema.toDDL()}, date date"
        ).parquet(output_dir)


def compact_log(feed_df: DataFrame) -> DataFrame:
    """Return the latest message per topic and key, with a count of the messages it `superseded`.

    Keys whose latest message is a tombstone (null value) are dropped. Messages without a key are all
    retained. Values are never parsed and are excluded from the shuffle that computes the counts.
    """
    key_cols = ["topic", "msg_key"]
    keyed_df = feed_df.where(col("msg_key").isNotNull())
    latest_df = latest_per_key(keyed_df, key_cols, FEED_ORDER).where(
        col("msg_value").isNotNull()
    )
    counts_df = keyed_df.groupBy(*key_cols).agg(
        (count_distinct("msg_partition", "msg_offset") - 1).alias("superseded")
    )
    null_key_df = (
        feed_df.where(col("msg_key").isNull())
        .distinct()
        .withColumn("superseded", lit(0))
    )
    return latest_df.join(counts_df, key_cols).unionByName(null_key_df)
