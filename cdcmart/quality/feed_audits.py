"""Change feed audits: offset gaps, replays, landing losses, schema drift and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from cdcmart.functions.fields import object_entries, json_type
from cdcmart.functions.rules import first_match
from cdcmart.functions.sketches import quantile_columns, quantiles
from cdcmart.functions.times import HOUR, day_of, floor_time, seconds_between
from cdcmart.ingest.messages import deduplicate_messages
from cdcmart.operators.ordered import running_max, nearest_non_null, scan
from cdcmart.schema import FEED_ORDER, MESSAGE_KEY, TABLES

_OPERATIONS = {"inserts": "c", "updates": "u", "rereads": "r", "deletes": "d"}


def find_offset_gaps(feed: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    previous_message = nearest_non_null(struct("msg_offset", "broker_time"))
    messages = feed.select(*MESSAGE_KEY, "broker_time").distinct()
    return (
        scan(
            messages,
            ["topic", "msg_partition"],
            ["msg_offset"],
            before={"previous": previous_message},
        )
        .where("msg_offset > previous.msg_offset + 1")
        .selectExpr(
            "topic",
            "msg_partition",
            "previous.msg_offset + 1 AS gap_start",
            "msg_offset - 1 AS gap_end",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "previous.broker_time AS time_before",
            "broker_time AS time_after",
        )
    )


def audit_replays(changes: DataFrame) -> DataFrame:
    """Count changes by operation per table and day, along with duplicate and out-of-order changes.

    A change is `resent` if an earlier change to the same row had the same LSN, and `stale` if an
    earlier one had a higher LSN.
    """
    row_keys = ["source_table", "row_id"]
    daily_keys = ["source_table", "feed_date"]
    deduplicated = changes.select(*row_keys, *FEED_ORDER, "op", "lsn").distinct()
    with_highest_lsn = scan(
        deduplicated,
        row_keys,
        FEED_ORDER,
        before={"highest_lsn": running_max(col("lsn"))},
    )
    dated_changes = with_highest_lsn.withColumn("feed_date", day_of("broker_time"))
    daily_counts = dated_changes.groupBy(*daily_keys).agg(
        count("*").alias("changes"),
        *(count_if(col("op") == op).alias(name) for name, op in _OPERATIONS.items()),
        count("lsn").alias("with_lsn"),
        count_if(col("highest_lsn") > col("lsn")).alias("stale"),
        count_distinct("row_id").alias("id_count"),
    )
    # For each row and non-null LSN, every change after the first counts as resent.
    original_counts = (
        dated_changes.where(col("lsn").isNotNull())
        .groupBy(*row_keys, "lsn")
        .agg(F.min("feed_date").alias("feed_date"))
        .groupBy(*daily_keys)
        .agg(count("*").alias("originals"))
    )
    resent_count = (col("with_lsn") - zeroifnull("originals")).alias("resent")
    return daily_counts.join(original_counts, daily_keys, "left").select(
        *daily_keys, "changes", *_OPERATIONS, resent_count, "stale", "id_count"
    )


def find_landing_losses(changes: DataFrame) -> DataFrame:
    """Return rows whose last landed image is not their latest change in log order.

    `cause` is `delete` or `bare_envelope` if the latest change was dropped during landing, or
    `overtaken` if an older change landed after it. A duplicate with the same LSN counts as up to date.
    """
    landed_position = when(col("wrapped") & ~col("is_delete"), struct(*FEED_ORDER))
    change_sort_key = struct(
        "lsn", struct(*FEED_ORDER).alias("position"), "is_delete", "wrapped"
    )
    is_up_to_date = expr(
        "landed_position <=> last.position OR (landed_lsn = last.lsn) IS TRUE"
    )
    cause = first_match(
        {
            "delete": col("last.is_delete"),
            "bare_envelope": ~col("last.wrapped"),
            "overtaken": lit(True),
        }
    )
    return (
        changes.groupBy("source_table", "row_id")
        .agg(
            F.max(change_sort_key).alias("last"),
            F.max(landed_position).alias("landed_position"),
            max_by("lsn", landed_position).alias("landed_lsn"),
        )
        .where(col("last.is_delete") | ~is_up_to_date)
        .select(
            "source_table",
            "row_id",
            cause.alias("cause"),
            col("last.lsn").alias("last_lsn"),
            "landed_lsn",
        )
    )


def detect_schema_drift(images: DataFrame) -> DataFrame:
    """Return the frequency and first/last seen times of each top-level field and JSON type per table."""
    deduplicated = deduplicate_messages(
        images.select("source_table", *FEED_ORDER, "image")
    )
    field_stats = (
        deduplicated.select(
            "source_table", "broker_time", posexplode(object_entries("image"))
        )
        .groupBy(
            "source_table",
            col("key").alias("field_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            count_if(col("pos") == 0).alias("as_first_field"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    # Every image has exactly one first field, so summing these counts gives the number of images.
    image_count = F.sum("as_first_field").over(Window.partitionBy("source_table"))
    declared_fields = [
        f"{table.name}.{column}" for table in TABLES for column in table.columns
    ]
    return field_stats.select(
        "source_table",
        "field_name",
        "json_type",
        "messages",
        (col("messages") / image_count).alias("share"),
        "first_seen",
        "last_seen",
        concat_ws(".", "source_table", "field_name")
        .isin(declared_fields)
        .alias("declared"),
    )


def compute_hourly_lag(changes: DataFrame) -> DataFrame:
    """Compute commit-to-broker lag statistics, in seconds, per table and hour."""
    percentiles = (50, 95, 99)
    lag_seconds = seconds_between("commit_time", "broker_time")
    return (
        changes.select("source_table", *FEED_ORDER, "commit_time")
        .distinct()
        .groupBy("source_table", floor_time("broker_time", HOUR).alias("hour_start"))
        .agg(
            count("commit_time").alias("change_count"),
            F.max(lag_seconds).alias("max_lag"),
            quantiles(lag_seconds, percentiles),
        )
        .where("change_count > 0")
        .select(
            "source_table",
            "hour_start",
            "change_count",
            "max_lag",
            *quantile_columns(percentiles),
        )
    )
