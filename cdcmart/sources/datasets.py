"""Read a directory of Parquet datasets with their declared schemas.

change_feed.parquet       raw messages as delivered by the broker
landed_<table>.parquet    previously landed, flattened row images
source_<table>.parquet    an extract of the source database
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcmart.schema import FEED_SCHEMA, TABLES, SourceTable
from cdcmart.sources.feed import DEFAULT_BATCH_FILES, read_folder_stream


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/change_feed.parquet")


def stream_feed(
    spark: SparkSession, data_dir: str, batch_files: int = DEFAULT_BATCH_FILES
) -> DataFrame:
    """Stream the recorded messages in place, reading at most `batch_files` files per micro-batch."""
    # A streaming source path must be a directory or a glob, and the dataset may be a single file.
    return read_folder_stream(spark, f"{data_dir}/{{change_feed.parquet}}", batch_files)


def read_landed(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return spark.read.schema(table.landed_schema).parquet(
        f"{data_dir}/landed_{table.name}.parquet"
    )


def read_all_landed(spark: SparkSession, data_dir: str) -> dict[SourceTable, DataFrame]:
    return {table: read_landed(spark, data_dir, table) for table in TABLES}


def read_extract(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    return spark.read.schema(table.extract_schema).parquet(
        f"{data_dir}/source_{table.name}.parquet"
    )


def read_all_extracts(
    spark: SparkSession, data_dir: str
) -> dict[SourceTable, DataFrame]:
    return {table: read_extract(spark, data_dir, table) for table in TABLES}
