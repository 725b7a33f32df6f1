"""Tests for landing and raw zone ingestion: file layout, corrupt input, crash recovery and idempotency."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from cdcmart.ingest import messages
from cdcmart.ingest.compaction import compact_landed, compact_log
from cdcmart.ingest.landing import Landing
from cdcmart.ingest.queries import compact_landing_files
from cdcmart.ingest.raw import RawZone
from cdcmart.plans.drills import PlannedFailure, crash_landing, make_fail_once_table
from cdcmart.quality.reconcile import find_row_differences
from cdcmart.schema import ACCOUNTS, CUSTOMERS, FEED_SCHEMA, TABLES, TRANSACTIONS
from cdcmart.sources.datasets import read_extract, read_feed, read_landed, stream_feed
from cdcmart.sources.feed import (
    read_folder_stream,
    from_kafka_records,
    read_kafka_stream,
)
from cdcmart.storage.files import FileSystem
from cdcmart.warehouse.staging import get_current_rows
from tests.compare import connect_duckdb, sort_rows, collect_sorted_rows
from tests.odd_bank import write_dataset

NOON = datetime(2026, 3, 2, 12)
CDC_MESSAGE = b'{"payload":{"after":{"id":1,"extra":{"kept":[1,2]}}}}'
# Synthetic corrupt test data.
CUT_OFF = b'{"payload":{"after":'
NOT_PARQUET = b"not a Parquet file"


def make_feed_rows(values: list[bytes], start_offset: int = 0) -> list[dict]:
    base_row = {
        "topic": ACCOUNTS.topic,
        "msg_partition": 0,
        "broker_time": NOON,
        "msg_key": None,
    }
    return [
        {**base_row, "msg_offset": offset, "msg_value": value}
        for offset, value in enumerate(values, start_offset)
    ]


def write_parquet_file(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def read_created_days_by_file(raw: RawZone) -> list[list[str]]:
    """Return the `created_day` values of each raw transactions file in row order, with nulls as empty strings."""
    files = Path(raw.tables[TRANSACTIONS].path).rglob("*.parquet")
    return [
        [day or "" for day in pq.ParquetFile(file).read(["created_day"])[0].to_pylist()]
        for file in files
    ]


@pytest.fixture
def inbox(tmp_path) -> Path:
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def test_landing_writes_full_images_to_bounded_files_and_reports_batch_counts(
    spark, tmp_path, inbox
):
    write_dataset(
        inbox, "a", FEED_SCHEMA, make_feed_rows([CDC_MESSAGE] * 5 + [CUT_OFF])
    )
    write_dataset(
        inbox, "b", FEED_SCHEMA, make_feed_rows([b'{"payload":{"op":"d"}}'], 6)
    )
    landing = Landing(spark, str(tmp_path / "landing"), batch_rows=2)
    batch_counts = []
    feed_df = read_folder_stream(spark, str(inbox), batch_files=1)
    landing.start(
        feed_df, on_batch=lambda _, counts: batch_counts.append(counts)
    ).awaitTermination()

    assert sorted(batch_counts, key=len) == [{}, {"accounts": 5, "unreadable": 1}]
    files = list((tmp_path / "landing/accounts/date=2026-03-02").rglob("*.parquet"))
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [1, 2, 2]
    assert len(list((tmp_path / "landing").rglob("*.parquet"))) == 4
    assert landing.images().first().image.toPython() == {
        "id": 1,
        "extra": {"kept": [1, 2]},
    }
    assert collect_sorted_rows(landing.unreadable(), "reason", "msg_value") == [
        ("bad_json", CUT_OFF)
    ]


def test_batch_replayed_after_crash_lands_and_loads_exactly_once(
    spark, tmp_path, inbox
):
    write_dataset(inbox, "a", FEED_SCHEMA, make_feed_rows([CDC_MESSAGE] * 3))
    landing = Landing(spark, str(tmp_path / "landing"))
    raw = RawZone(spark, str(tmp_path / "raw"))
    crash_landing(landing, read_folder_stream(spark, str(inbox)))
    assert not (tmp_path / "landing/_progress/commits/0").exists()
    raw.load(landing.root)
    # Simulate an even earlier crash, before the batch manifest was written.
    (tmp_path / "landing/_batches/000000000001.json").unlink()
    Landing(spark, landing.root).start(
        read_folder_stream(spark, str(inbox))
    ).awaitTermination()
    raw.load(landing.root)
    assert (landing.images().count(), raw.read(ACCOUNTS).count()) == (3, 3)


def test_recorded_feed_streams_from_parquet_directory(spark, tmp_path):
    spark.createDataFrame(make_feed_rows([CDC_MESSAGE] * 4), FEED_SCHEMA).write.parquet(
        str(tmp_path / "change_feed.parquet")
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    landing.start(stream_feed(spark, str(tmp_path))).awaitTermination()
    assert landing.images().count() == 4


@pytest.mark.parametrize(
    ("bare_envelopes", "reasons"),
    [(False, ["no_payload"] * 2), (True, [None, "delete"])],
)
def test_bare_envelopes_are_accepted_only_when_enabled(spark, bare_envelopes, reasons):
    values = [
        CDC_MESSAGE,
        b'{"payload":null,"after":{"id":3}}',
        b'{"after":{"id":2}}',
        b'{"after":null,"op":"d"}',
    ]
    rows = messages.classify_messages(
        spark.createDataFrame(make_feed_rows(values), FEED_SCHEMA), bare_envelopes
    ).collect()
    assert [row.reason for row in rows] == [None, "bad_payload", *reasons]
    assert [row.image.toPython()["id"] for row in rows if row.image] == (
        [1, 2] if bare_envelopes else [1]
    )


def test_duplicate_json_key_resolves_to_last_value(spark):
    feed_df = spark.createDataFrame(
        make_feed_rows([b'{"payload":{"after":{"id":1,"id":2}}}']), FEED_SCHEMA
    )
    assert collect_sorted_rows(messages.changes(feed_df), "row_id") == [(2,)]


def test_kafka_records_map_to_feed_schema(spark):
    kafka_df = spark.sql(
        """SELECT X'37' AS key, X'7B7D' AS value, 'other.prefix.accounts' AS topic, 2 AS partition, 9L AS offset,
                  TIMESTAMP '2026-03-02 12:00:00Z' AS timestamp"""
    )
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == [
        (ACCOUNTS.topic, 2, 9, NOON, "7", b"{}")
    ]


def test_kafka_stream_subscribes_to_all_table_topics_from_earliest_offset(monkeypatch):
    monkeypatch.setattr(
        "cdcmart.sources.feed.from_kafka_records", lambda records: records
    )
    mock_spark = Mock()
    read_kafka_stream(mock_spark, "broker:9092", "core.public", batch_messages=50)
    options = mock_spark.readStream.format("kafka").options.call_args.kwargs
    assert (
        options["subscribe"]
        == "core.public.customers,core.public.accounts,core.public.transactions"
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        50,
    )


def test_load_skips_corrupt_files_and_missing_tables_and_finds_backdated_files(
    spark, tmp_path
):
    partition_dir = tmp_path / "landing/accounts/date=2026-01-01"
    raw = RawZone(spark, str(tmp_path / "raw"))
    write_parquet_file(partition_dir / "a.parquet", id=[1], change_pos=[1])
    (partition_dir / "corrupt.parquet").write_bytes(NOT_PARQUET)
    raw.load(str(tmp_path / "landing"))
    write_parquet_file(partition_dir / "restored.parquet", id=[2], change_pos=[2])
    os.utime(partition_dir / "restored.parquet", (1e9, 1e9))
    raw.load(str(tmp_path / "landing"))

    assert collect_sorted_rows(raw.images(ACCOUNTS), "id") == [(1,), (2,)]
    assert raw.images(CUSTOMERS).count() == 0
    [(skipped_path,)] = collect_sorted_rows(raw.unreadable_files(ACCOUNTS), "path")
    assert skipped_path.endswith("corrupt.parquet")


@pytest.mark.parametrize("announced", [True, False])
def test_files_with_schema_drift_load_exactly_once(spark, tmp_path, announced):
    table_dir = tmp_path / "landing/transactions"
    raw = RawZone(spark, str(tmp_path / "raw"))
    write_parquet_file(
        table_dir / "date=1/whole.parquet",
        id=[1],
        related_account_id=[2**62 + 1],
        status=["FAILED"],
    )
    write_parquet_file(
        table_dir / "date=1/a [b].parquet",
        id=[2, 3],
        related_account_id=[1.2e10, float("nan")],
        unknown=[1, 2],
    )
    write_parquet_file(
        table_dir / "date=2/nulls.parquet",
        id=pa.array([4], pa.int32()),
        related_account_id=[None],
        amount=[5],
    )
    (table_dir / "date=2/corrupt.parquet").write_bytes(NOT_PARQUET)
    for _ in range(2):
        raw.load(str(tmp_path / "landing"), drifting=announced)

    assert collect_sorted_rows(
        raw.images(TRANSACTIONS), "id", "related_account_id", "amount", "status"
    ) == [
        (1, 2**62 + 1, None, "FAILED"),
        (2, 12_000_000_000, None, None),
        (3, None, None, None),
        (4, None, 5.0, None),
    ]
    assert [
        Path(path).name
        for (path,) in collect_sorted_rows(raw.unreadable_files(TRANSACTIONS), "path")
    ] == ["corrupt.parquet"]


def test_corrupt_file_with_valid_footer_is_reported(spark, tmp_path):
    partition_dir = tmp_path / "landing/accounts/date=2026-01-01"
    raw = RawZone(spark, str(tmp_path / "raw"))
    write_parquet_file(partition_dir / "sound.parquet", id=[1])
    write_parquet_file(partition_dir / "damaged.parquet", id=range(100))
    content = (partition_dir / "damaged.parquet").read_bytes()
    (partition_dir / "damaged.parquet").write_bytes(
        content[:4] + NOT_PARQUET + content[4 + len(NOT_PARQUET) :]
    )
    raw.load(str(tmp_path / "landing"))

    assert collect_sorted_rows(raw.images(ACCOUNTS), "id") == [(1,)]
    assert collect_sorted_rows(raw.unreadable_files(ACCOUNTS), "error") == [
        ("gave 0 of its 100 rows",)
    ]


def test_late_arriving_batch_is_loaded_and_noop_load_skips_partition_listing(
    spark, tmp_path, inbox, monkeypatch
):
    landing = Landing(spark, str(tmp_path / "landing"))
    raw = RawZone(spark, str(tmp_path / "raw"))
    for offset, day in enumerate([28, 1]):
        [message] = make_feed_rows([CDC_MESSAGE], offset)
        write_dataset(
            inbox,
            str(day),
            FEED_SCHEMA,
            [message | {"broker_time": NOON.replace(day=day)}],
        )
        landing.start(read_folder_stream(spark, str(inbox))).awaitTermination()
        raw.load(landing.root)
    listed_folders = []
    original_names = FileSystem.names
    monkeypatch.setattr(
        FileSystem,
        "names",
        lambda fs, folder: listed_folders.append(folder) or original_names(fs, folder),
    )
    monkeypatch.setattr("cdcmart.ingest.raw.list_files", None)
    RawZone(spark, raw.root).load(landing.root)

    assert collect_sorted_rows(raw.read(ACCOUNTS), "msg_offset", "raw_version") == [
        (0, 1),
        (1, 2),
    ]
    assert not any(
        f"landing/{table.name}" in folder
        for folder in listed_folders
        for table in TABLES
    )


def test_all_external_files_load_in_bounded_batches(spark, tmp_path, monkeypatch):
    for row_id in range(7):
        write_parquet_file(
            tmp_path
            / f"landing/accounts/date=2026-01-0{row_id % 3 + 1}/{row_id}.parquet",
            id=[row_id],
        )
    monkeypatch.setattr("cdcmart.ingest.raw._FOLDERS_AT_ONCE", 2)
    monkeypatch.setattr("cdcmart.ingest.raw._FILES_AT_ONCE", 2)
    raw = RawZone(spark, str(tmp_path / "raw"))
    raw.load(str(tmp_path / "landing"))
    assert collect_sorted_rows(raw.images(ACCOUNTS), "id") == [
        (row_id,) for row_id in range(7)
    ]


@pytest.mark.parametrize(
    "times",
    [
        [None, "infinity", *(f"2026-01-{day}T10:00:00Z" for day in range(31, 9, -1))],
        ["2026-01-05T10:00:00Z"],
        [None],
    ],
    ids=["many days", "one instant", "undated"],
)
def test_large_transactions_file_is_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, times
):
    monkeypatch.setattr("cdcmart.ingest.raw._ROWS_PER_SORT", 200)
    rows = [(i, i if i % 2 else None, times[i % len(times)]) for i in range(2000)] * 2
    column_names = ["change_pos", "id", "created_at"]
    columns = map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.string()])
    write_parquet_file(
        tmp_path / "landing/transactions/date=2026-02-01/a.parquet",
        **dict(zip(column_names, columns)),
    )
    raw = RawZone(spark, str(tmp_path / "raw"))
    raw.load(str(tmp_path / "landing"))

    days_by_file = read_created_days_by_file(raw)
    assert max(map(len, days_by_file)) <= 300
    assert all(days == sorted(days) for days in days_by_file)
    assert collect_sorted_rows(raw.images(TRANSACTIONS), *column_names) == sort_rows(
        rows
    )


def test_large_transaction_extracts_and_appends_are_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cdcmart.ingest.raw._ROWS_PER_SORT", 200)
    rows = [{"id": row_id} for row_id in range(2000)]
    landing = Landing(spark, str(tmp_path / "landing"))
    raw = RawZone(spark, str(tmp_path / "raw"))
    landing.seed(
        {TRANSACTIONS: spark.createDataFrame(rows, TRANSACTIONS.extract_schema)}, NOON
    )
    raw.load(landing.root)
    raw.append(
        {
            TRANSACTIONS: spark.createDataFrame(
                rows, TRANSACTIONS.landed_schema
            ).coalesce(1)
        }
    )

    assert max(map(len, read_created_days_by_file(raw))) <= 300
    assert collect_sorted_rows(raw.images(TRANSACTIONS), "id") == sort_rows(
        (row["id"],) for row in rows * 2
    )


def test_large_transactions_load_skips_corrupt_file_with_valid_footer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cdcmart.ingest.raw._ROWS_PER_SORT", 200)
    partition_dir = tmp_path / "landing/transactions/date=2026-01-01"
    raw = RawZone(spark, str(tmp_path / "raw"))
    write_parquet_file(partition_dir / "sound.parquet", id=range(2000))
    content = (partition_dir / "sound.parquet").read_bytes()
    (partition_dir / "damaged.parquet").write_bytes(
        content[:4] + NOT_PARQUET + content[4 + len(NOT_PARQUET) :]
    )
    raw.load(str(tmp_path / "landing"))

    assert max(map(len, read_created_days_by_file(raw))) <= 300
    assert collect_sorted_rows(raw.images(TRANSACTIONS), "id") == [
        (row_id,) for row_id in range(2000)
    ]
    assert collect_sorted_rows(raw.unreadable_files(TRANSACTIONS), "error") == [
        ("gave 0 of its 2000 rows",)
    ]


def test_corrupt_file_is_reported_after_crash_and_loads_after_repair(spark, tmp_path):
    partition_dir = tmp_path / "landing/accounts/date=2026-01-01"
    raw = RawZone(spark, str(tmp_path / "raw"))
    write_parquet_file(partition_dir / "sound.parquet", id=[1])
    (partition_dir / "corrupt.parquet").write_bytes(NOT_PARQUET)
    raw.tables[ACCOUNTS] = make_fail_once_table(raw.tables[ACCOUNTS])
    with pytest.raises(PlannedFailure):
        raw.load(str(tmp_path / "landing"), drifting=True)
    raw.load(str(tmp_path / "landing"))
    assert (
        collect_sorted_rows(raw.images(ACCOUNTS), "id"),
        raw.unreadable_files(ACCOUNTS).count(),
    ) == ([(1,)], 1)

    write_parquet_file(partition_dir / "corrupt.parquet", id=[2])
    for _ in range(2):
        raw.retry_unreadable()
    assert (
        collect_sorted_rows(raw.images(ACCOUNTS), "id"),
        raw.unreadable_files(ACCOUNTS).count(),
    ) == ([(1,), (2,)], 0)


def test_trailing_data_after_injected_end_marker_is_rejected(spark):
    forged_message = b'{"payload":{"after":{"id":1}}},"end of message"] junk'
    classified_df = messages.classify_messages(
        spark.createDataFrame(make_feed_rows([forged_message]), FEED_SCHEMA)
    )
    assert collect_sorted_rows(classified_df, "reason") == [("bad_json",)]


def test_recovering_skipped_images_is_idempotent(spark, tmp_path):
    feed_df = spark.createDataFrame(
        make_feed_rows([CDC_MESSAGE, b'{"after":{"id":2}}', b'{"after":{}}']) * 2,
        FEED_SCHEMA,
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    assert [
        collect_sorted_rows(landing.recover(feed_df), "msg_offset") for _ in range(2)
    ] == [[(1,)], []]
    assert landing.images().count() == 1


def test_extract_supersedes_older_records_but_not_newer_ones(spark, tmp_path, inbox):
    landing = Landing(spark, str(tmp_path / "landing"))
    raw = RawZone(spark, str(tmp_path / "raw"))
    write_dataset(
        inbox,
        "a",
        FEED_SCHEMA,
        make_feed_rows([b'{"payload":{"after":{"id":1,"customer_id":2}}}']),
    )
    landing.start(read_folder_stream(spark, str(inbox))).awaitTermination()
    for day, expected_customer_id in [(1, 2), (6, 6), (4, 6)]:
        extract_df = spark.createDataFrame(
            [{"id": 1, "customer_id": day}], ACCOUNTS.extract_schema
        )
        landing.seed({ACCOUNTS: extract_df}, NOON.replace(day=day))
        raw.load(landing.root)
        assert collect_sorted_rows(
            get_current_rows(raw.images(ACCOUNTS), ACCOUNTS), "customer_id"
        ) == [(expected_customer_id,)]


def test_full_images_load_despite_corrupt_file(spark, tmp_path, inbox):
    write_dataset(inbox, "a", FEED_SCHEMA, make_feed_rows([CDC_MESSAGE]))
    landing = Landing(spark, str(tmp_path / "landing"))
    raw = RawZone(spark, str(tmp_path / "raw"))
    landing.start(read_folder_stream(spark, str(inbox))).awaitTermination()
    for table in (ACCOUNTS, CUSTOMERS):
        (tmp_path / "landing" / table.name / "corrupt.parquet").write_bytes(NOT_PARQUET)
    raw.load(landing.root, foreign_files=True)

    [row] = raw.read(ACCOUNTS).collect()
    assert (row.v.toPython(), row.broker_time) == (
        {"id": 1, "extra": {"kept": [1, 2]}},
        NOON,
    )
    assert [raw.unreadable_files(table).count() for table in TABLES] == [1, 1, 0]
    assert raw.images(CUSTOMERS).count() == 0


def test_load_retried_after_crash_before_snapshot_commit_adds_no_duplicates(
    spark, tmp_path
):
    write_parquet_file(
        tmp_path / "landing/accounts/date=2026-01-01/a.parquet",
        id=[1, 2],
        change_pos=[1, 2],
    )
    RawZone(spark, str(tmp_path / "raw")).load(str(tmp_path / "landing"))
    for snapshot_file in (tmp_path / "raw/_cuts").iterdir():
        snapshot_file.unlink()
    raw = RawZone(spark, str(tmp_path / "raw"))
    raw.load(str(tmp_path / "landing"))
    assert collect_sorted_rows(raw.pinned().images(ACCOUNTS), "id") == [(1,), (2,)]


def test_seeding_from_extract_is_idempotent(spark, tmp_path, odd_bank):
    landing = Landing(spark, str(tmp_path / "landing"))
    raw = RawZone(spark, str(tmp_path / "raw"))
    extracts = {table: read_extract(spark, odd_bank, table) for table in TABLES}
    for _ in range(2):
        landing.seed(extracts, datetime(2026, 3, 1))
        raw.load(landing.root)
    for table, extract_df in extracts.items():
        assert raw.read(table).count() == extract_df.count()
        assert (
            collect_sorted_rows(
                find_row_differences(raw.images(table), extract_df, table)
            )
            == []
        )


def test_compaction_deduplicates_and_limits_rows_per_file(spark, tmp_path, odd_bank):
    landed_df = read_landed(spark, odd_bank, ACCOUNTS)
    compacted_df = compact_landed(landed_df, str(tmp_path / "once"), file_rows=5)
    recompacted_df = compact_landed(compacted_df, str(tmp_path / "twice"))
    assert (
        collect_sorted_rows(compacted_df, *landed_df.columns)
        == collect_sorted_rows(recompacted_df, *landed_df.columns)
        == collect_sorted_rows(landed_df.distinct())
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "once").rglob("*.parquet")
        )
        == 5
    )


def test_failed_compaction_leaves_no_output(spark, tmp_path, odd_bank):
    failing_df = read_landed(spark, odd_bank, ACCOUNTS).withColumn(
        "id", raise_error("lost").cast("bigint")
    )
    with pytest.raises(PySparkException):
        compact_landed(failing_df, str(tmp_path / "compacted"))
    assert list(tmp_path.iterdir()) == []


def test_compaction_report_counts_rows_and_files(spark, odd_bank):
    report = collect_sorted_rows(
        compact_landing_files(spark, odd_bank)
        .where("source_table = 'accounts'")
        .drop("source_table")
    )
    expected = connect_duckdb(odd_bank).sql(
        """SELECT landed_at::DATE, count(DISTINCT file_name), count(*), count(DISTINCT change_pos),
                  count(DISTINCT id), 1
           FROM landed_accounts GROUP BY 1 ORDER BY 1"""
    )
    assert report == expected.fetchall()


def test_log_compaction_preserves_message_bytes_and_is_idempotent(spark, odd_bank):
    feed_df = read_feed(spark, odd_bank)
    compacted_df = compact_log(feed_df).select(*feed_df.columns)
    assert set(collect_sorted_rows(compacted_df)) < set(collect_sorted_rows(feed_df))
    assert collect_sorted_rows(
        compact_log(compacted_df), *feed_df.columns
    ) == collect_sorted_rows(compacted_df)
