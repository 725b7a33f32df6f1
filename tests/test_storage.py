"""Tests for table storage: atomic writes, idempotent appends, and upserts that leave unaffected partitions intact."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, date_add, lit, raise_error

from cdcmart.operators.merge import (
    BROADCAST_KEYS,
    DuplicateKeyError,
    require_unique,
    upsert,
)
from cdcmart.storage.log import ConcurrentWriteError, CommitLog
from cdcmart.storage.scratch import checkpoint_with_metric, held, new_scratch_path
from cdcmart.storage.table import COMPACT_EVERY, NULL_PARTITION, Partitioning, Table
from cdcmart.storage.views import build_select_all_sql
from tests.compare import final_plan, collect_sorted_rows, count_parquet_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    df = spark.createDataFrame(
        [(1, MONDAY), (2, TUESDAY), (3, None), (None, None)], "id int, day date"
    )
    return Table(spark, str(tmp_path / "table"), Partitioning.by_day("day")).append(
        df, progress=0
    )


def test_failed_write_leaves_table_unchanged(table):
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("id", raise_error("lost").cast("int")), progress=1
        )
    reopened = Table(table.spark, table.path, table.partitioning)
    assert (collect_sorted_rows(reopened.read()), reopened.progress) == (rows_before, 0)


def test_reader_keeps_snapshot_after_self_overwrite(table):
    snapshot_df = table.read()
    table.replace(table.read().where("id = 1"))
    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_append_skips_replayed_batch(table):
    for progress in (1, 1, 0):
        table.append(table.read(), progress)
    assert table.read().count() == 8


def test_compaction_merges_all_but_latest_append(spark, tmp_path):
    log_table = Table(spark, str(tmp_path / "log"))
    batch_ids = range(COMPACT_EVERY)
    for batch_id in [*batch_ids, batch_ids[-1]]:
        log_table.append(spark.range(batch_id, batch_id + 1, 1, 1), progress=batch_id)
    assert len(log_table.folders()) == 2
    assert collect_sorted_rows(log_table.read()) == [
        (batch_id,) for batch_id in batch_ids
    ]
    assert collect_sorted_rows(log_table.read(after=log_table.version - 1)) == [
        (batch_ids[-1],)
    ]


def test_empty_overwrite_preserves_schema(table):
    table.replace(table.read().limit(0))
    assert (table.read().dtypes, table.read().count()) == (
        [("id", "int"), ("day", "date")],
        0,
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_upsert_moves_rows_evolves_schema_and_preserves_other_partitions(
    spark, configure, table, broadcast_keys
):
    configure(
        {BROADCAST_KEYS: broadcast_keys, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    tuesday_folders = [
        folder for folder in table.folders() if folder.endswith(str(TUESDAY))
    ]
    updates = [(1, WEDNESDAY, "moved"), (3, None, "changed"), (None, None, "added")]
    upsert(
        table, spark.createDataFrame(updates, "id int, day date, note string"), ["id"]
    )
    merged_rows = collect_sorted_rows(table.read(), "id", "day", "note")
    assert len(merged_rows) == 5 and set(merged_rows) == {
        *updates,
        (2, TUESDAY, None),
        (None, None, None),
    }
    assert collect_sorted_rows(table.fold().read(), "id", "day", "note") == merged_rows
    assert table.partitions() == [str(TUESDAY), str(WEDNESDAY), NULL_PARTITION]
    assert tuesday_folders[0] in table.folders()


@pytest.fixture
def large_table(spark, tmp_path) -> Table:
    df = spark.range(3000).select(
        "id", date_add(lit(MONDAY), (col("id") % 3).cast("int")).alias("day")
    )
    return Table(spark, str(tmp_path / "large"), Partitioning.by_day("day")).append(df)


def test_upsert_writes_only_source_rows(spark, large_table):
    for _ in range(2):
        upsert(
            large_table, spark.range(2995, 3005).withColumn("day", lit(MONDAY)), ["id"]
        )
    assert count_parquet_rows(f"{large_table.path}/data") == 3020
    for df in (large_table.read(), spark.sql(build_select_all_sql(large_table))):
        assert collect_sorted_rows(df.where("id > 2992")) == [
            (2993, WEDNESDAY),
            *((n, MONDAY) for n in range(2994, 3005)),
        ]


@pytest.mark.parametrize(("first_id", "probed"), [(3000, False), (2999, True)])
def test_upsert_skips_lookup_for_new_ids_and_does_not_shuffle_target_keys(
    spark, configure, large_table, first_id, probed
):
    class SpyTable(Table):
        def supersede(self, superseded_df, *args):
            assert (superseded_df is not None) == probed
            assert superseded_df is None or "hashpartitioning" not in final_plan(
                superseded_df
            )
            return super().supersede(superseded_df, *args)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    spy_table = SpyTable(spark, large_table.path, large_table.partitioning)
    upsert(
        spy_table, spark.range(first_id, 3010).withColumn("day", lit(MONDAY)), ["id"]
    )
    assert large_table.read().count() == 3010


def test_date_filter_on_view_prunes_partitions(spark, large_table):
    upsert(large_table, spark.range(1).withColumn("day", lit(TUESDAY)), ["id"])
    monday_df = spark.sql(build_select_all_sql(large_table)).where(col("day") == MONDAY)
    for file in Path(large_table.path, "data").rglob("*.parquet"):
        if file.parent.name != f"day={MONDAY}":
            file.write_text("damaged on purpose, so that reading it would fail")
    assert len(monday_df.collect()) == 999


def test_expire_preserves_retained_versions_and_deletes_only_own_files(spark, table):
    upsert(table, spark.createDataFrame([(1, WEDNESDAY)], "id int, day date"), ["id"])
    merged_rows = collect_sorted_rows(table.fold().read())
    assert table.expire(before=2).left_over == []
    assert (table.has_version(1), collect_sorted_rows(table.at(2).read())) == (
        False,
        merged_rows,
    )

    non_owner_result = Table(spark, table.path, table.partitioning).expire(before=99)
    assert non_owner_result.freed_bytes == 0 and len(non_owner_result.left_over) == 3
    assert table.expire(before=99).freed_bytes > 0
    assert not any(Path(path).exists() for path in non_owner_result.left_over)
    assert (
        collect_sorted_rows(Table(spark, table.path, table.partitioning).read())
        == merged_rows
    )
    assert count_parquet_rows(table.path) == len(merged_rows)


def test_commit_log_finds_latest_commit_without_listing(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.append({"number": 1})
    monkeypatch.setattr(CommitLog, "numbers", None)
    for version in range(2, 20):
        commit_log.append({"number": version})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": version}


def test_require_unique_rejects_duplicate_non_null_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id int")
    assert require_unique(df.where("NOT id <=> 2"), ["id"]).count() == 3
    with pytest.raises(DuplicateKeyError, match="id=2"):
        require_unique(df, ["id"])


def test_concurrent_write_rejects_later_commit(spark, table):
    class ConflictingTable(Table):
        def _write_folders(self, df):
            table.append(df)
            return super()._write_folders(df)

    with pytest.raises(ConcurrentWriteError):
        ConflictingTable(spark, table.path, table.partitioning).replace(table.read())
    assert table.read().count() == 8


def test_scratch_path_uses_root_from_session_config(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: "hdfs://cluster/shared/")
    assert new_scratch_path(spark, "job").startswith(
        "hdfs://cluster/shared/cdcmart/job-"
    )


def test_held_deletes_temporary_files_on_exit(spark):
    with held(spark.range(10)) as df:
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert df.count() == 10 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_checkpoint_returns_metric_for_empty_result(spark):
    empty_df = (
        spark.range(10)
        .groupBy("id")
        .count()
        .where("count > 1")
        .join(spark.range(5), "id")
    )
    assert checkpoint_with_metric(empty_df, count("*"))[1] == 0
