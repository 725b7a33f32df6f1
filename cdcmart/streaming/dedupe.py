"""Exact deduplication of the at-least-once stream, regardless of arrival order.

The earliest duplicate can change whenever a lagging partition catches up, so no watermark can
finalize the result. All duplicates are therefore journaled by period, and the earliest is selected
each time a period is computed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when

from cdcmart.functions.money import exceeds_sum_limit
from cdcmart.functions.rules import first_match
from cdcmart.functions.times import DAY, floor_time, is_within_interval
from cdcmart.ingest import messages
from cdcmart.operators.latest import first_per_key
from cdcmart.schema import FEED_ORDER, TRANSACTIONS
from cdcmart.storage.table import NULL_PARTITION
from cdcmart.streaming.job import PeriodJob

# Maximum allowed difference between a change's event time and its broker time.
MAX_CLOCK_GAP = DAY
RESEND_WINDOW = 3 * DAY


class NewTransactionsJob(PeriodJob):
    """Base job for transaction inserts. Duplicates have the same ID and event time, so they share a period."""

    def transform(self, feed: DataFrame) -> DataFrame:
        quarantine_rules = {
            "no_time": col("created_at").isNull(),
            "far_off": ~is_within_interval("created_at", "broker_time", MAX_CLOCK_GAP),
            "huge_amount": exceeds_sum_limit("amount"),
        }
        return (
            messages.parse_typed_changes(feed, TRANSACTIONS)
            .where("op = 'c'")
            .select(
                TRANSACTIONS.key,
                *TRANSACTIONS.value_columns,
                *FEED_ORDER,
                first_match(quarantine_rules).alias("set_aside"),
            )
            .withColumn("time", when(col("set_aside").isNull(), col("created_at")))
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined inserts, one row per message, with the reason in `set_aside`."""
        return self.journal.read([NULL_PARTITION]).drop("time", "period").distinct()


def deduplicate_inserts(inserts: DataFrame) -> DataFrame:
    """Keep the first insert in feed order for each transaction ID and event time."""
    return first_per_key(inserts, [TRANSACTIONS.key, "time"], FEED_ORDER)


def drop_resent_changes(
    changes: DataFrame, window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Drop changes that arrive within `window` after a duplicate, even if that duplicate was dropped too.

    Duplicates share a table, row ID and non-null LSN. With time buckets of length `window`, only the
    first occurrence in a bucket can be kept, and only the last one in the previous bucket can suppress
    it. This is computed on keys alone and yields one row per bucket however often a change is resent.
    """
    dedup_keys = ["source_table", "row_id", "lsn", "message"]
    previous_broker_time = lag("last").over(
        Window.partitionBy(*dedup_keys).orderBy("last")
    )
    retained_keys = (
        changes.withColumn("message", when(col("lsn").isNull(), struct(*FEED_ORDER)))
        .groupBy(*dedup_keys, floor_time("broker_time", window))
        .agg(
            F.min(struct(*FEED_ORDER)).alias("first"),
            F.max("broker_time").alias("last"),
        )
        .select("source_table", "first.*", previous_broker_time.alias("previous"))
        .where(
            col("previous").isNull()
            | ~is_within_interval("previous", "broker_time", window)
        )
    )
    return changes.join(retained_keys, ["source_table", *FEED_ORDER], "left_semi")


class DedupedChanges(PeriodJob):
    """Maintains a change log that excludes duplicates resent within three days."""

    memory = RESEND_WINDOW
    result_time = "broker_time"

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            messages.changes(feed)
            .drop("wrapped", "commit_time")
            .withColumn("time", col("broker_time"))
        )

    def compute(self, events: DataFrame) -> DataFrame:
        # Include the period in the keys so that row images are read only for the periods being rewritten.
        message_keys = ["msg_offset", "msg_partition", "source_table", "period"]
        return first_per_key(
            drop_resent_changes(events, self.memory), message_keys, message_keys
        ).drop("time")

    def result(self) -> DataFrame:
        """Return the source metadata of each retained change. The `results` table also holds the row images."""
        return self.results.read().select(
            "source_table",
            "msg_partition",
            "msg_offset",
            "broker_time",
            "row_id",
            "lsn",
            "op",
        )
