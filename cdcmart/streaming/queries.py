"""Queries that run the streaming jobs over a recorded feed.

The feed is replayed in several chunks, and the job is restarted from its checkpoint for each one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cdcmart.functions.times import DAY
from cdcmart.schema import ACCOUNTS, CUSTOMERS
from cdcmart.session import defaults
from cdcmart.sources.datasets import read_extract, read_feed
from cdcmart.sources.feed import FeedReplayer
from cdcmart.storage.scratch import new_scratch_path
from cdcmart.streaming.activity import AccountSessions, HourlyTotals
from cdcmart.streaming.alerts import PostingMatch, StuckPending, VelocityAlerts
from cdcmart.streaming.dedupe import DedupedChanges
from cdcmart.streaming.job import StreamJob
from cdcmart.streaming.mirrors import CustomerHistory, LatestAccounts, TransactionFacts


def stream_latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest state, regardless of the order in which changes arrive.

    Values come from the latest row image in the database log and are retained after a delete, which
    sets `is_deleted`. The minimum and maximum balance are computed over all row images.
    """
    return _replay_job(spark, data_dir, LatestAccounts)


def stream_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate changes that were redelivered within three days.

    The feed has at-least-once delivery, and non-idempotent consumers need each change exactly once.
    Duplicates share table, ID and LSN; a change without an LSN is always kept.
    """
    return _replay_job(spark, data_dir, partial(DedupedChanges, period=DAY))


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly transaction totals by event time, excluding rows whose arrival is over a day off.

    Each inserted transaction is counted once, even if redelivered. `delayed_count` is the number that
    arrived after their hour had ended, and therefore changed an already published total.
    """
    return _replay_job(spark, data_dir, partial(HourlyTotals, period=DAY))


def stream_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the stream, enriched with accounts and customers from the extract.

    Latency is minutes rather than a day, and unlike the daily fact table it reflects status changes
    and deletes.
    """
    accounts, customers = (
        read_extract(spark, data_dir, table).withColumnRenamed("id", table.key)
        for table in (ACCOUNTS, CUSTOMERS)
    )
    return _replay_job(
        spark,
        data_dir,
        partial(TransactionFacts, accounts=accounts, customers=customers),
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer history that captures changes between daily runs.

    Versions are valid between the commit times of the changes that open and close them. Late-arriving
    changes are applied in database log order, and a delete closes the open version.
    """
    return _replay_job(spark, data_dir, CustomerHistory)


def stream_posting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which payments are posted to their account's balance within ten minutes.

    Each inserted, completed transaction is matched with the next update of its account by commit time.
    `posted_at` is null for unmatched payments, which need investigation.
    """
    return _replay_job(spark, data_dir, partial(PostingMatch, period=DAY))


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's incoming transactions.

    An inactivity gap of more than 30 minutes ends a session. Open sessions are also emitted, and a
    late-arriving transaction may merge two sessions.
    """
    return _replay_job(spark, data_dir, partial(AccountSessions, period=DAY))


def stream_stuck_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that stayed pending for more than a day.

    The alert fires when feed time passes the deadline, without requiring another message for the
    transaction. `resolved_at` is set if the transaction is later settled or deleted.
    """
    return _replay_job(spark, data_dir, StuckPending)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which an account made at least three outgoing payments.

    Rapid withdrawals and transfers are typical of an account takeover. Windows slide every
    15 minutes, and `receivers` is the number of distinct recipient accounts.
    """
    return _replay_job(spark, data_dir, partial(VelocityAlerts, period=DAY))


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
) -> DataFrame:
    job = job_factory(spark, new_scratch_path(spark, "stream"))
    replayer = FeedReplayer.in_even_waves(read_feed(spark, data_dir))
    # Each shuffle partition has its own state store, and adaptive query execution can't coalesce them.
    with defaults(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        job.backfill(replayer)
    return job.result()
