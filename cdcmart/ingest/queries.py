"""Ingestion jobs over a dataset directory. Each writes to a fresh workspace and returns a report."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    to_json,
    when,
)

from cdcmart.functions.fields import filled_fields, id_field, money_field, text_field
from cdcmart.functions.times import day_of
from cdcmart.ingest import messages
from cdcmart.ingest.compaction import compact_landed, compact_log
from cdcmart.ingest.landing import DEFAULT_FILE_ROWS, Landing, write_landing_files
from cdcmart.ingest.raw import RawZone
from cdcmart.operators.latest import union_by_name
from cdcmart.parallel import run_in_parallel
from cdcmart.runs import EXTRACT_TIME, RUNS
from cdcmart.schema import MESSAGE_KEY, TABLES, TRANSACTIONS, SourceTable
from cdcmart.sources.datasets import (
    read_all_extracts,
    read_all_landed,
    read_feed,
    stream_feed,
)
from cdcmart.sources.feed import DEFAULT_BATCH_FILES
from cdcmart.storage.scratch import held, create_scratch_table, new_scratch_path
from cdcmart.storage.table import Partitioning

logger = logging.getLogger(__name__)


def land_change_feed(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int = DEFAULT_FILE_ROWS,
    batch_files: int = DEFAULT_BATCH_FILES,
) -> DataFrame:
    """Write the whole feed to a date-partitioned landing zone and return one row per landed image.

    Landing persists the changes before any downstream processing. Duplicates are kept, deletes are
    skipped, and malformed messages are quarantined and logged. Each result row has the image's table,
    landing date, feed position, id and non-null field count.

    Each micro-batch reads at most `batch_files` feed files and writes at most `batch_rows` images per file.
    """
    landing_zone = Landing(spark, new_scratch_path(spark, "landing"), batch_rows)
    landing_zone.start(stream_feed(spark, data_dir, batch_files)).awaitTermination()
    return landing_zone.images().select(
        "source_table",
        "landing_date",
        "msg_partition",
        "msg_offset",
        id_field("image", "$.id").alias("row_id"),
        filled_fields("image").alias("field_count"),
    )


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the landing zone and summarise each raw row from its stored value.

    Landed rows are written to date-partitioned files and loaded as is, including duplicates and null ids.
    `label` is the email or the type, and `money` is the balance or the amount.
    """
    root = new_scratch_path(spark, "raw-load")
    write_landing_files(spark, read_all_landed(spark, data_dir), f"{root}/landing")
    raw_zone = RawZone(spark, f"{root}/raw")
    raw_zone.load(f"{root}/landing")
    return union_by_name(
        raw_zone.read(table).select(
            lit(table.name).alias("source_table"),
            "change_pos",
            id_field("v", "$.id").cast("string").alias("row_id"),
            *_summary_columns(table),
            filled_fields("v").alias("filled_fields"),
        )
        for table in TABLES
    )


def load_raw_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of landed files incrementally and report which load ingested each file.

    Loaded files are tracked between loads so that each load processes only new data. Returns one row
    per table, landed file and load. A final extra load finds no new files and adds no rows.
    """
    root = new_scratch_path(spark, "raw-load")
    landed_dfs = read_all_landed(spark, data_dir)
    raw_zone = RawZone(spark, f"{root}/raw")
    for load_no, run in enumerate(RUNS, start=1):
        write_landing_files(
            spark,
            {table: run.arrived(df) for table, df in landed_dfs.items()},
            f"{root}/landing",
        )
        raw_zone.load(f"{root}/landing", load_no)
    raw_zone.load(f"{root}/landing", len(RUNS) + 1)
    return (
        union_by_name(
            raw_zone.read(table).withColumn("source_table", lit(table.name))
            for table in TABLES
        )
        .groupBy("source_table", "file_name", "load_no")
        .agg(
            count("*").alias("row_count"),
            count_if(id_field("v", "$.id").isNull()).alias("null_ids"),
            F.min("change_pos").alias("first_pos"),
            F.max("change_pos").alias("last_pos"),
        )
    )


def bootstrap_raw_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the landing and raw zones from the database extract and summarise each raw row.

    A new warehouse must backfill the rows that predate CDC. They are landed in the CDC format, with
    money as doubles and timestamps as ISO strings, and then go through the regular load.
    """
    root = new_scratch_path(spark, "bootstrap")
    landing_zone = Landing(spark, f"{root}/landing")
    raw_zone = RawZone(spark, f"{root}/raw")
    landing_zone.seed(read_all_extracts(spark, data_dir), EXTRACT_TIME)
    raw_zone.load(landing_zone.root)
    return union_by_name(
        raw_zone.read(table).select(
            lit(table.name).alias("source_table"),
            id_field("v", "$.id").alias("row_id"),
            (
                id_field("v", f"$.{table.parent.key}") if table.parent else lit(None)
            ).alias("parent_id"),
            *_summary_columns(table),
        )
        for table in TABLES
    )


def quarantine_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skipped message and its reason, storing malformed ones with their original bytes.

    Together with the landed images, this accounts for the whole feed. Each message has one row, with the
    first matching `reason` and its delivery count in `copies`. `quarantined` is true only for malformed
    messages, not for deletes, messages without an image or messages on other topics.
    """
    is_quarantined = col("reason").isin(*messages.UNREADABLE_REASONS)
    skipped_df = (
        messages.classify_messages(read_feed(spark, data_dir))
        .where(col("reason").isNotNull())
        .groupBy(
            *MESSAGE_KEY,
            "reason",
            is_quarantined.alias("quarantined"),
            length("msg_value").alias("value_bytes"),
            when(is_quarantined, col("msg_value")).alias("original_value"),
        )
        .agg(count("*").alias("copies"))
    )
    stored_df = (
        create_scratch_table(spark, "quarantine", Partitioning.by_flag("quarantined"))
        .replace(skipped_df)
        .read()
    )
    logger.info(
        "messages not landed: %s", dict(stored_df.groupBy("reason").count().collect())
    )
    return stored_df.select(
        *MESSAGE_KEY, "reason", "quarantined", "copies", "value_bytes"
    )


def decode_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed as a typed change log, including the deletes and bare envelopes that landing drops.

    Replicas and audits need every change and its database log position. Returns one row per message
    with a row id; a change resent at a different offset gets a separate row.
    """
    key_columns = ["source_table", "msg_partition", "msg_offset"]
    changes_df = messages.deduplicate_messages(
        messages.changes(read_feed(spark, data_dir))
    )
    stored_df = create_scratch_table(spark, "change-log").replace(changes_df).read()
    return stored_df.select(
        *key_columns, "row_id", "op", "is_delete", "wrapped", "lsn", "commit_time"
    )


def type_feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's transaction images to their declared types and quarantine invalid rows.

    One bad value must not fail a load. Returns both valid and quarantined rows, one per message, with
    `bad_fields` listing the non-null fields that could not be cast.
    """
    key_columns = ["msg_partition", "msg_offset"]
    images_df = messages.images(read_feed(spark, data_dir), [TRANSACTIONS]).select(
        *key_columns, "image"
    )
    is_valid = col("bad_fields") == ""
    typed_df = messages.cast_images(images_df, TRANSACTIONS).withColumn(
        "image", when(~is_valid, to_json("image"))
    )
    valid_table = create_scratch_table(spark, "typed-transactions")
    quarantine_table = create_scratch_table(spark, "quarantine")
    with held(typed_df.distinct()) as distinct_df:
        valid_df = distinct_df.where(is_valid).drop("image")
        invalid_df = distinct_df.where(~is_valid)
        run_in_parallel(
            spark,
            [
                partial(valid_table.replace, valid_df),
                partial(quarantine_table.replace, invalid_df),
            ],
        )
    return union_by_name([valid_table.read(), quarantine_table.read()]).select(
        *key_columns,
        col("id").alias("transaction_id"),
        "account_id",
        "related_account_id",
        "amount",
        col("txn_type").alias("transaction_type"),
        "status",
        col("created_at").alias("transaction_time"),
        "bad_fields",
    )


def compact_landing_files(
    spark: SparkSession, data_dir: str, file_rows: int = DEFAULT_FILE_ROWS
) -> DataFrame:
    """Compact small landed files and report before and after counts by table and date.

    Files of a few dozen rows slow down every downstream scan. Compaction also drops exact duplicates,
    which does not affect staging. `file_rows` is the maximum number of rows per output file.
    """
    root = new_scratch_path(spark, "compacted")

    def compact_table(table: SourceTable, landed_df: DataFrame) -> DataFrame:
        before_df = landed_df.groupBy(day_of("landed_at").alias("landing_date")).agg(
            count_distinct("file_name").alias("files_before"),
            count("*").alias("rows_before"),
        )
        after_df = (
            compact_landed(landed_df, f"{root}/{table.name}", file_rows)
            .groupBy(col("date").alias("landing_date"))
            .agg(
                count("*").alias("rows_after"),
                count_distinct("id").alias("id_count"),
                count_distinct("_metadata.file_name").alias("files_after"),
            )
        )
        return before_df.join(after_df, "landing_date").select(
            lit(table.name).alias("source_table"), "*"
        )

    return union_by_name(
        run_in_parallel(
            spark,
            [
                partial(compact_table, *item)
                for item in read_all_landed(spark, data_dir).items()
            ],
        )
    )


def compact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest message for each key, byte for byte, and report the retained messages.

    A new consumer can start from this instead of replaying the whole log. Keys that end in a tombstone
    are dropped, keyless messages are all kept, and `superseded` counts the messages each one replaces.
    """
    compacted_df = compact_log(read_feed(spark, data_dir))
    stored_df = (
        create_scratch_table(spark, "compacted-feed").replace(compacted_df).read()
    )
    value_bytes = length("msg_value").alias("value_bytes")
    return stored_df.select(
        *MESSAGE_KEY, "msg_key", "broker_time", value_bytes, "superseded"
    )


def _summary_columns(table: SourceTable) -> list[Column]:
    money = (
        money_field("v", f"$.{table.money}")
        if table.money
        else lit(None).cast("double")
    )
    return [
        text_field("v", f"$.{table.label}").alias("label"),
        money.alias("money"),
        text_field("v", "$.created_at").alias("created_at"),
    ]
