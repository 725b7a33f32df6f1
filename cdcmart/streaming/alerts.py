"""Streaming payment alerts: payout velocity, missing postings and stuck pending transactions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from cdcmart.functions.money import as_double, total
from cdcmart.functions.times import DAY, HOUR, at, floor_time, is_within_interval
from cdcmart.ingest.messages import parse_typed_changes
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import first_per_key, union_by_name
from cdcmart.operators.merge import upsert
from cdcmart.operators.ordered import as_of_join
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import (
    ACCOUNTS,
    COMPLETED,
    FEED_ORDER,
    PENDING,
    TRANSACTIONS,
    TRANSFER,
    WITHDRAWAL,
)
from cdcmart.storage.table import Partitioning
from cdcmart.streaming.dedupe import (
    MAX_CLOCK_GAP,
    NewTransactionsJob,
    deduplicate_inserts,
)
from cdcmart.streaming.job import MicroBatch, PeriodJob, StreamJob


class VelocityAlerts(NewTransactionsJob):
    """Flags accounts with three or more payouts in a one-hour window that slides every 15 minutes."""

    window = HOUR
    slide = timedelta(minutes=15)
    least_payouts = 3
    reach = window - slide
    result_time = "window_start"

    def compute(self, events: DataFrame) -> DataFrame:
        window_starts = [
            floor_time("time", self.slide) - lit(self.slide * n)
            for n in range(self.window // self.slide)
        ]
        return (
            deduplicate_inserts(events)
            .where(
                col("account_id").isNotNull()
                & col("txn_type").isin(WITHDRAWAL, TRANSFER)
            )
            .withColumn("window_start", explode(array(*window_starts)))
            .groupBy("account_id", "window_start")
            .agg(
                count("*").alias("txn_count"),
                total("amount").alias("total_amount"),
                count_distinct("related_account_id").alias("receivers"),
            )
            .where(col("txn_count") >= self.least_payouts)
            .withColumn("total_amount", as_double("total_amount"))
        )


class PostingMatch(PeriodJob):
    """Matches each completed payment to its account's first update in the next ten minutes, if any.

    A stream-stream join would pair every payment of a hot account with every nearby update in a
    single task. An as-of join over the journal avoids that fan-out, and either side may arrive first.
    """

    reach = timedelta(minutes=10)
    result_time = "commit_time"

    def transform(self, feed: DataFrame) -> DataFrame:
        payments = parse_typed_changes(feed, TRANSACTIONS).where(
            (col("op") == "c")
            & (col("status") == COMPLETED)
            & col("account_id").isNotNull()
        )
        account_updates = parse_typed_changes(feed, ACCOUNTS).where(col("op") == "u")
        common_columns = ["account_id", col("commit_time").alias("time"), *FEED_ORDER]
        events = union_by_name(
            [
                payments.select(*common_columns, "transaction_id"),
                account_updates.select(*common_columns, "balance"),
            ]
        )
        return events.where(is_within_interval("time", "broker_time", MAX_CLOCK_GAP))

    def compute(self, events: DataFrame) -> DataFrame:
        is_payment = col("transaction_id").isNotNull()
        payments = deduplicate_inserts(events.where(is_payment))
        joined_df = as_of_join(
            payments.select("transaction_id", "account_id", "time"),
            events.where(~is_payment).select(
                "account_id", "time", "balance", *FEED_ORDER
            ),
            ["account_id"],
            "time",
            forward=True,
            tie_break=FEED_ORDER,
        )
        posting = when(
            is_within_interval("time", "match.time", self.reach), col("match")
        )
        return joined_df.select(
            "transaction_id",
            "account_id",
            col("time").alias("commit_time"),
            posting["time"].alias("posted_at"),
            posting["balance"].alias("balance"),
        )


class StuckPending(StreamJob):
    """Flags transactions that stay pending for more than a day.

    The watch list holds pending transactions that weren't resolved in time. Messages on any topic
    advance the job's clock (the maximum broker time), and each batch flags overdue entries, so an
    alert fires even if no further message arrives for that transaction.
    """

    patience = DAY

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        partitioning = Partitioning.by_id_range(TRANSACTIONS.key)
        super().__init__(spark, job_dir, partitioning)
        self.clock = self.table("clock")
        self.watch_list = self.table("watch_list", partitioning)

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Journal the changes that start or end a pending state, and store the maximum broker time seen."""
        is_pending = when(col("is_deleted"), False).otherwise(col("status") == PENDING)
        events = (
            parse_typed_changes(batch_df, TRANSACTIONS)
            .select(
                "transaction_id",
                "account_id",
                "amount",
                is_pending.alias("pending"),
                *FEED_ORDER,
            )
            .dropna(subset="pending")
        )
        max_broker_time_df = self.clock.stacked_with(
            batch_df.select("broker_time")
        ).agg(F.max("broker_time").alias("broker_time"))
        run_in_parallel(
            self.spark,
            [
                partial(self.journal.append, events, batch_id),
                partial(self.clock.replace, max_broker_time_df, batch_id),
            ],
        )

    def apply(self, batch: MicroBatch) -> None:
        """Recompute the watch list entries for transactions in this batch, and flag newly overdue entries."""
        [max_broker_time] = self.clock.read().first()
        is_overdue = col("pending_since") < at(
            max_broker_time and max_broker_time - self.patience
        )
        entries = self._unresolved(batch.with_earlier_rows(TRANSACTIONS.key))
        batch.replace_its_keys(
            self.watch_list, entries.withColumn("alerted", is_overdue), TRANSACTIONS.key
        )
        newly_overdue = self.watch_list.read().where(is_overdue & ~col("alerted"))
        if not newly_overdue.isEmpty():
            upsert(
                self.watch_list,
                newly_overdue.withColumn("alerted", lit(True)),
                [TRANSACTIONS.key],
            )

    def result(self) -> DataFrame:
        return self.watch_list.read().where("alerted").drop("alerted", "id_range")

    def _unresolved(self, events: DataFrame) -> DataFrame:
        """Return each transaction's first pending row image, unless it was resolved within the timeout."""
        feed_position = struct(*FEED_ORDER)
        first_pending = first_per_key(
            events.where("pending"), ["transaction_id"], FEED_ORDER
        ).select("transaction_id", "account_id", "amount", feed_position.alias("since"))
        resolutions = (
            lookup_join(
                events.where("NOT pending"),
                first_pending.select("transaction_id", "since"),
                "transaction_id",
                "inner",
            )
            .where(feed_position > col("since"))
            .groupBy("transaction_id")
            .agg(F.min("broker_time").alias("resolved_at"))
        )
        return (
            first_pending.join(resolutions, "transaction_id", "left")
            .selectExpr(
                "transaction_id",
                "account_id",
                "amount",
                "since.broker_time AS pending_since",
                "resolved_at",
            )
            .where(
                col("resolved_at").isNull()
                | ~is_within_interval("pending_since", "resolved_at", self.patience)
            )
        )
