"""Tests that streaming results are independent of micro-batch boundaries and batch replays."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from cdcmart.crosscheck import get_expected_sql
from cdcmart.schema import ACCOUNTS, CUSTOMERS, FEED_SCHEMA, TRANSACTIONS
from cdcmart.sources.datasets import read_extract, read_feed
from cdcmart.sources.feed import FeedReplayer, read_folder_stream
from cdcmart.streaming import queries
from cdcmart.streaming.activity import AccountSessions, HourlyTotals
from cdcmart.streaming.alerts import PostingMatch, StuckPending, VelocityAlerts
from cdcmart.streaming.dedupe import DedupedChanges
from cdcmart.streaming.mirrors import CustomerHistory, LatestAccounts, TransactionFacts
from tests.compare import assert_matches_sql, collect_sorted_rows, count_parquet_rows
from tests.odd_bank import write_dataset

DEDUPLICATING_JOBS = {
    DedupedChanges: queries.stream_dedupe_changes,
    HourlyTotals: queries.stream_hourly_totals,
    AccountSessions: queries.stream_account_sessions,
    VelocityAlerts: queries.stream_velocity_alerts,
}
ORDER_INDEPENDENT_JOBS = {
    **DEDUPLICATING_JOBS,
    LatestAccounts: queries.stream_latest_accounts,
    CustomerHistory: queries.stream_customer_history,
    PostingMatch: queries.stream_posting_match,
    StuckPending: queries.stream_stuck_pending,
}


def crash_after_writing(job_class, spark, job_dir, stream_df, *lookup_dfs):
    class CrashingJob(job_class):
        def apply(self, batch):
            super().apply(batch)
            raise RuntimeError("planned crash")

    with pytest.raises(StreamingQueryException, match="planned crash"):
        CrashingJob(spark, job_dir, *lookup_dfs).start(stream_df).awaitTermination()


@pytest.mark.parametrize("job_class", DEDUPLICATING_JOBS)
def test_result_is_independent_of_batch_boundaries_and_replay(
    spark, tmp_path, odd_bank, job_class
):
    replayer = FeedReplayer(
        read_feed(spark, odd_bank),
        [datetime(2026, 3, 2, 0, 10), datetime(2026, 3, 7, 0, 30)],
    )
    for batch_index in replayer.waves():
        if batch_index == 1:
            crash_after_writing(job_class, spark, str(tmp_path), replayer.stream())
        job = job_class(spark, str(tmp_path))
        job.start(replayer.stream()).awaitTermination()
    assert_matches_sql(
        job.result(), get_expected_sql(DEDUPLICATING_JOBS[job_class]), odd_bank
    )


@pytest.mark.parametrize("job_class", ORDER_INDEPENDENT_JOBS)
def test_tolerates_one_week_of_partition_lag(spark, tmp_path, odd_bank, job_class):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "home")
    for partition in (1, 0):
        read_feed(spark, odd_bank).where(col("msg_partition") == partition).write.mode(
            "append"
        ).parquet(input_dir)
        if partition == 0:
            crash_after_writing(
                job_class, spark, job_dir, read_folder_stream(spark, input_dir)
            )
        job = job_class(spark, job_dir)
        job.start(read_folder_stream(spark, input_dir)).awaitTermination()
    assert_matches_sql(
        job.result(), get_expected_sql(ORDER_INDEPENDENT_JOBS[job_class]), odd_bank
    )


def test_transaction_facts_tolerate_crash_and_partition_lag(spark, tmp_path, odd_bank):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "home")
    lookup_dfs = [
        read_extract(spark, odd_bank, t).withColumnRenamed("id", t.key)
        for t in (ACCOUNTS, CUSTOMERS)
    ]
    for partition in (1, 0):
        read_feed(spark, odd_bank).where(col("msg_partition") == partition).write.mode(
            "append"
        ).parquet(input_dir)
        crash_after_writing(
            TransactionFacts,
            spark,
            job_dir,
            read_folder_stream(spark, input_dir),
            *lookup_dfs,
        )
        job = TransactionFacts(spark, job_dir, *lookup_dfs)
        job.start(read_folder_stream(spark, input_dir)).awaitTermination()
    assert_matches_sql(
        job.result(), get_expected_sql(queries.stream_fact_transactions), odd_bank
    )


def process_insert_batch(
    job,
    input_dir,
    offset: int,
    sent: datetime,
    topic: str = TRANSACTIONS.topic,
    lsn=None,
    **after_image,
) -> None:
    """Write one CDC insert event and run the job to process it as a separate micro-batch."""
    value = json.dumps(
        {"payload": {"op": "c", "after": after_image, "source": {"lsn": lsn}}}
    ).encode()
    message = {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "broker_time": sent,
        "msg_value": value,
    }
    input_dir.mkdir(exist_ok=True)
    write_dataset(input_dir, str(offset), FEED_SCHEMA, [message])
    job.start(read_folder_stream(job.spark, str(input_dir))).awaitTermination()


def test_heartbeat_alone_triggers_stuck_pending_alert(spark, tmp_path):
    job = StuckPending(spark, str(tmp_path / "home"))
    input_dir = tmp_path / "inbox"
    process_insert_batch(
        job, input_dir, 0, datetime(2026, 3, 1), id=1, status="PENDING"
    )
    assert collect_sorted_rows(job.result()) == []
    process_insert_batch(
        job, input_dir, 1, datetime(2026, 3, 2, 0, 1), topic="heartbeat.bank"
    )
    assert collect_sorted_rows(job.result(), "transaction_id", "resolved_at") == [
        (1, None)
    ]


def test_insert_arriving_days_late_is_quarantined(spark, tmp_path):
    job = HourlyTotals(spark, str(tmp_path / "home"))
    process_insert_batch(
        job,
        tmp_path / "inbox",
        0,
        datetime(2026, 3, 5),
        id=1,
        created_at="2026-03-01T00:00:00Z",
    )
    assert (
        collect_sorted_rows(job.result()),
        collect_sorted_rows(job.set_aside(), "transaction_id", "set_aside"),
    ) == ([], [(1, "far_off")])


def test_insert_is_counted_regardless_of_partition_lag(spark, tmp_path):
    job = HourlyTotals(spark, str(tmp_path / "home"))
    for offset, day in enumerate([28, 29, 1]):
        sent = datetime(2026, 3, day)
        process_insert_batch(
            job,
            tmp_path / "inbox",
            offset,
            sent,
            id=offset,
            created_at=f"{sent.isoformat()}Z",
        )
    assert collect_sorted_rows(job.result(), "txn_count") == [(1,)] * 3


def test_out_of_order_duplicates_keep_earliest_event(spark, tmp_path):
    job = HourlyTotals(spark, str(tmp_path / "home"))
    created_at = "2026-03-01T09:00:00Z"
    process_insert_batch(
        job,
        tmp_path / "inbox",
        0,
        datetime(2026, 3, 1, 10, 30),
        id=1,
        amount=99,
        created_at=created_at,
    )
    process_insert_batch(
        job,
        tmp_path / "inbox",
        1,
        datetime(2026, 3, 1, 9, 30),
        id=1,
        amount=10,
        created_at=created_at,
    )
    assert collect_sorted_rows(
        job.result(), "txn_count", "total_amount", "delayed_count"
    ) == [(1, 10.0, 0)]


def test_earlier_duplicate_on_another_account_splits_session(spark, tmp_path):
    job = AccountSessions(spark, str(tmp_path / "home"))
    inserts = [
        (1, 7, "09:40", 12),
        (3, 7, "10:40", 12),
        (4, 7, "11:05", 12),
        (2, 7, "10:10", 12),
        (2, 8, "10:10", 11),
    ]
    batch_results = []
    for offset, (transaction_id, account_id, created_time, sent_hour) in enumerate(
        inserts
    ):
        after_image = {
            "id": transaction_id,
            "account_id": account_id,
            "created_at": f"2026-03-01T{created_time}:00Z",
        }
        process_insert_batch(
            job,
            tmp_path / "inbox",
            offset,
            datetime(2026, 3, 1, sent_hour),
            **after_image,
        )
        batch_results.append(
            collect_sorted_rows(job.result(), "account_id", "txn_count")
        )
    assert batch_results[2:] == [[(7, 1), (7, 2)], [(7, 4)], [(7, 1), (7, 2), (8, 1)]]


def test_emitted_change_is_retracted_when_earlier_duplicate_arrives(spark, tmp_path):
    job = DedupedChanges(spark, str(tmp_path / "home"))
    batch_results = []
    for offset, day in enumerate([7, 1, 4]):
        process_insert_batch(
            job, tmp_path / "inbox", offset, datetime(2026, 3, day), lsn=5, id=1
        )
        batch_results.append(collect_sorted_rows(job.result(), "msg_offset"))
    assert batch_results == [[(0,)], [(0,), (1,)], [(1,)]]


def test_oversized_amount_is_quarantined_without_failing_stream(spark, tmp_path):
    job = HourlyTotals(spark, str(tmp_path / "home"))
    for offset, amount in enumerate([1e40, 2.5]):
        after_image = {
            "id": offset,
            "amount": amount,
            "created_at": "2026-03-01T00:00:00Z",
        }
        process_insert_batch(
            job, tmp_path / "inbox", offset, datetime(2026, 3, 1), **after_image
        )
    assert collect_sorted_rows(job.result(), "total_amount") == [(2.5,)]
    assert collect_sorted_rows(job.set_aside(), "amount", "set_aside") == [
        (1e40, "huge_amount")
    ]


@pytest.mark.parametrize(
    "table", [ACCOUNTS, CUSTOMERS, TRANSACTIONS], ids=lambda table: table.name
)
def test_single_row_batch_has_low_write_amplification(spark, tmp_path, odd_bank, table):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "home")
    lookup_dfs = [
        read_extract(spark, odd_bank, t).withColumnRenamed("id", t.key)
        for t in (ACCOUNTS, CUSTOMERS)
    ]
    job_class = {ACCOUNTS: LatestAccounts, CUSTOMERS: CustomerHistory}.get(table)
    job = (
        job_class(spark, job_dir)
        if job_class
        else TransactionFacts(spark, job_dir, *lookup_dfs)
    )
    read_feed(spark, odd_bank).write.parquet(str(input_dir))
    job.start(read_folder_stream(spark, str(input_dir))).awaitTermination()
    count_before = count_parquet_rows(job_dir)
    process_insert_batch(
        job, input_dir, 10**6, datetime(2026, 3, 9), table.topic, lsn=10**9, id=424242
    )
    process_insert_batch(
        job,
        input_dir,
        10**6 + 1,
        datetime(2026, 3, 9),
        table.topic,
        lsn=10**9 + 1,
        id=424242,
    )
    assert count_before > 20 and count_parquet_rows(job_dir) - count_before == 5
    assert job.result().where(col(table.key) == 424242).count() == 1
