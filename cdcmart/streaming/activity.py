"""Streaming aggregations of new transactions by event time.

Results are written after each micro-batch without waiting for a watermark, so the latest hours
and sessions are always available, and late-arriving transactions update them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, lit

from cdcmart.functions.money import as_double, total
from cdcmart.functions.times import HOUR, floor_time
from cdcmart.operators.latest import latest_per_key
from cdcmart.streaming.dedupe import NewTransactionsJob, deduplicate_inserts
from cdcmart.streaming.job import MicroBatch, parse_period_numbers

SESSION_GAP = timedelta(minutes=30)


class HourlyTotals(NewTransactionsJob):
    """Aggregates transaction counts and amounts by hour and transaction type."""

    result_time = "hour_start"

    def compute(self, events: DataFrame) -> DataFrame:
        hour_start = floor_time("time", HOUR)
        return (
            deduplicate_inserts(events)
            .groupBy(hour_start.alias("hour_start"), "txn_type")
            .agg(
                count("*").alias("txn_count"),
                total("amount").cast("double").alias("total_amount"),
                count_if(col("broker_time") >= hour_start + lit(HOUR)).alias(
                    "delayed_count"
                ),
            )
        )


class AccountSessions(NewTransactionsJob):
    """Sessionizes each account's transactions, splitting on inactivity longer than `SESSION_GAP`.

    A session is stored with its running totals in every period in which it is active. A batch can
    therefore resume from the period before its earliest transaction, regardless of session length.
    """

    result_time = "session_end"

    def compute(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate transactions into partial sessions by account and time bucket.

        A bucket of length `SESSION_GAP` cannot contain two sessions, so even hot accounts yield few rows.
        """
        return (
            deduplicate_inserts(events)
            .where("account_id IS NOT NULL")
            .groupBy("account_id", floor_time("time", SESSION_GAP).alias("slot"))
            .agg(
                F.min("time").alias("session_start"),
                F.max("time").alias("session_end"),
                count("*").alias("txn_count"),
                total("amount").alias("total_amount"),
            )
            .drop("slot")
        )

    def apply(self, batch: MicroBatch) -> None:
        first_period = sorted(parse_period_numbers(batch.partitions))[:1]
        lookback_partitions = [str(period - 1) for period in first_period]
        affected_partitions = [
            str(period)
            for period in parse_period_numbers(self.journal.partitions())
            if first_period and period >= first_period[0]
        ]
        partial_sessions = self.results.stacked_with(
            self.compute(self.journal.read(affected_partitions)), lookback_partitions
        )
        dedup_keys = [
            "account_id",
            "session_start",
            expr(self.results.partitioning.expression),
        ]
        sessions = latest_per_key(
            compute_running_sessions(partial_sessions), dedup_keys, ["session_end"]
        )
        self.results.write(
            sessions, lookback_partitions + affected_partitions, batch.number
        )

    def result(self) -> DataFrame:
        sessions = super().result().where("is_last").drop("is_last")
        return sessions.withColumn("total_amount", as_double("total_amount"))


def compute_running_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Return the session start and running totals for each partial session. `is_last` flags a session's final row."""
    account_window = Window.partitionBy("account_id").orderBy("session_end")
    session_window = Window.partitionBy("account_id", "session").orderBy("session_end")
    is_new_session = col("session_start") > lag("session_end").over(
        account_window
    ) + lit(SESSION_GAP)
    return (
        partial_sessions.withColumn("after_silence", is_new_session)
        .withColumn("session", count_if("after_silence").over(account_window))
        .select(
            "account_id",
            F.min("session_start").over(session_window).alias("session_start"),
            "session_end",
            F.sum("txn_count").over(session_window).alias("txn_count"),
            F.sum("total_amount").over(session_window).alias("total_amount"),
            lead("session_end").over(session_window).isNull().alias("is_last"),
        )
    )
