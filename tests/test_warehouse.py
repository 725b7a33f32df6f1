"""Tests for warehouse guarantees under repeated, failed and partial runs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, parse_json

from cdcmart.crosscheck import get_expected_sql
from cdcmart.ingest.messages import parse_typed_changes
from cdcmart.operators.scd2 import find_period_violations
from cdcmart.plans import daily
from cdcmart.plans.daily import run_daily, run_report
from cdcmart.plans.drills import PlannedFailure, fail_next_write, make_fail_once_table
from cdcmart.plans.flow import create_loaded_warehouse
from cdcmart.plans.queries import (
    daily_warehouse_run,
    expire_table_versions,
    run_layers_concurrently,
)
from cdcmart.plans.resync import resync
from cdcmart.runs import EXTRACT_TIME, REPORT_TIME, RUNS
from cdcmart.schema import ACCOUNTS, TABLES, TRANSACTIONS, SourceTable
from cdcmart.sources.datasets import (
    read_all_extracts,
    read_all_landed,
    read_extract,
    read_feed,
    read_landed,
)
from cdcmart.storage.scratch import eager_checkpoint, create_scratch_table
from cdcmart.storage.table import Partitioning
from cdcmart.warehouse import facts, history, replicas
from cdcmart.warehouse.catalog import FACT_TABLE, HISTORY_TABLES, Warehouse
from cdcmart.warehouse.queries import CHANNEL
from cdcmart.warehouse.staging import get_current_rows, build_staging_view
from tests.compare import connect_duckdb, collect_sorted_rows

LATER = datetime(2026, 4, 1)


def load(warehouse: Warehouse, images_by_table: dict[SourceTable, dict]) -> None:
    """Append one full row image to each of the given raw tables."""
    change_pos = sum(raw_table.version for raw_table in warehouse.raw.tables.values())
    warehouse.raw.append(
        {
            table: warehouse.spark.createDataFrame(
                [{"change_pos": change_pos}], table.landed_schema
            )
            .coalesce(1)
            .withColumn("image", parse_json(lit(json.dumps(image))))
            for table, image in images_by_table.items()
        }
    )


def test_failed_step_aborts_run_and_retry_skips_completed_steps(spark, odd_bank):
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append(read_all_landed(spark, odd_bank))
    fail_next_write(warehouse, [FACT_TABLE])
    with pytest.raises(PlannedFailure):
        run_daily(warehouse, REPORT_TIME)
    committed_folders = {
        name: table.folders()
        for name, table in warehouse.tables.items()
        if table.exists()
    }
    assert set(committed_folders) == set(HISTORY_TABLES.values())

    reopened = Warehouse(spark, warehouse.root, warehouse.namespace)
    run_daily(reopened, REPORT_TIME)
    reopened.publish()
    assert all(
        reopened.tables[name].folders() == folders
        for name, folders in committed_folders.items()
    )
    for name, table in reopened.tables.items():
        assert (
            spark.table(f"{reopened.namespace}.{name}").count()
            == table.read().count()
            > 0
        )


def test_condense_preserves_staged_rows_and_avoids_scanning_old_raw_files(
    spark, odd_bank
):
    warehouse = Warehouse.temporary(spark)
    landed_df = read_landed(spark, odd_bank, ACCOUNTS)
    warehouse.raw.append({ACCOUNTS: RUNS[1].visible(landed_df)})
    old_files = set(warehouse.raw.read(ACCOUNTS).inputFiles())
    warehouse.condense(ACCOUNTS)
    warehouse.raw.append({ACCOUNTS: RUNS[2].arrived(landed_df)})

    staged_df = build_staging_view(warehouse.images(ACCOUNTS), ACCOUNTS, LATER)
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        build_staging_view(landed_df, ACCOUNTS, LATER)
    )
    assert old_files and old_files.isdisjoint(staged_df.inputFiles())


def test_malformed_value_raises_in_strict_mode_and_is_null_in_lenient_mode(spark):
    lenient_warehouse = Warehouse.temporary(spark)
    image = parse_json(lit('{"id": 1, "balance": "n/a", "currency": null}'))
    landed_df = spark.createDataFrame(
        [{"change_pos": 1}], ACCOUNTS.landed_schema
    ).withColumn("image", image)
    lenient_warehouse.raw.append({ACCOUNTS: landed_df})
    strict_df = Warehouse(spark, lenient_warehouse.root, strict=True).staging_view(
        ACCOUNTS, LATER
    )

    assert collect_sorted_rows(
        lenient_warehouse.staging_view(ACCOUNTS, LATER), "account_id", "balance"
    ) == [("1", None)]
    assert collect_sorted_rows(strict_df, "account_id", "currency", "account_type") == [
        ("1", None, None)
    ]
    with pytest.raises(PySparkException, match="unreadable balance: n/a"):
        strict_df.collect()


def test_run_daily_rejects_unknown_layers(spark):
    with pytest.raises(ValueError, match="dimensions"):
        run_daily(Warehouse.temporary(spark), REPORT_TIME, ["dimensions"])


def test_empty_fact_table_is_populated_by_lookback_load_but_not_watermark_load(
    spark, odd_bank
):
    transactions_df, accounts_df = (
        read_landed(spark, odd_bank, table) for table in (TRANSACTIONS, ACCOUNTS)
    )
    cases = [
        (
            facts.load_past_watermark,
            build_staging_view(accounts_df, ACCOUNTS, LATER),
            0,
        ),
        (
            facts.load_with_lookback,
            get_current_rows(accounts_df, ACCOUNTS),
            get_current_rows(transactions_df, TRANSACTIONS).count(),
        ),
    ]
    for load_facts, account_lookup_df, expected_count in cases:
        table = create_scratch_table(spark, "facts", facts.BY_DAY)
        load_facts(table, transactions_df.limit(0), account_lookup_df, REPORT_TIME)
        load_facts(table, transactions_df, account_lookup_df, LATER)
        assert table.read().count() == expected_count


def test_full_refresh_overwrites_existing_facts(spark, odd_bank):
    transactions_df, accounts_df = (
        read_landed(spark, odd_bank, table) for table in (TRANSACTIONS, ACCOUNTS)
    )
    table = create_scratch_table(spark, "facts", facts.BY_DAY)
    for images_df in (transactions_df, transactions_df.where("id = 5")):
        facts.load_full(
            table, images_df, build_staging_view(accounts_df, ACCOUNTS, LATER), LATER
        )
    assert collect_sorted_rows(table.read(), "transaction_id") == [("5",)]


def test_daily_snapshot_extends_backfill_without_rewriting_closed_versions(
    spark, odd_bank
):
    landed_df = read_landed(spark, odd_bank, ACCOUNTS)
    table = create_scratch_table(spark, "history", history.BY_OPEN_FLAG)
    history.backfill(table, RUNS[0].visible(landed_df), ACCOUNTS)
    closed_folders = [f for f in table.folders() if f.endswith("false")]
    dtypes_before = set(table.read().dtypes)
    staged_df = build_staging_view(landed_df, ACCOUNTS, LATER)
    history.snapshot(table, staged_df, ACCOUNTS, LATER)

    tracked_columns = ["account_id", *history.TRACKED_COLUMNS[ACCOUNTS]]
    assert collect_sorted_rows(
        table.read().where("valid_to IS NULL"), *tracked_columns
    ) == collect_sorted_rows(staged_df, *tracked_columns)
    assert collect_sorted_rows(find_period_violations(table.read(), "account_id")) == []
    assert closed_folders[0] in table.folders()
    assert set(table.read().dtypes) == dtypes_before


def test_soft_deletes_are_idempotent_and_order_independent(spark, odd_bank):
    changes_df = eager_checkpoint(
        parse_typed_changes(read_feed(spark, odd_bank), TRANSACTIONS, [CHANNEL])
    )
    early_df = changes_df.where(F.day("broker_time") < 5)
    late_df = changes_df.where(F.day("broker_time") >= 5)

    def build_replica(batches):
        replica = create_scratch_table(
            spark, "replica", Partitioning.by_day("created_at", "txn_date")
        )
        replica.replace(
            replicas.from_extract(
                read_extract(spark, odd_bank, TRANSACTIONS), TRANSACTIONS
            )
        )
        for batch_df in batches:
            replicas.apply_with_soft_deletes(
                replica, batch_df, TRANSACTIONS, ["channel"]
            )
        return replica.read()

    assert "channel" not in build_replica([early_df]).columns
    single_batch_df = build_replica([changes_df])
    assert collect_sorted_rows(
        build_replica([late_df, early_df, early_df]), *single_batch_df.columns
    ) == collect_sorted_rows(single_batch_df)


def test_no_data_loss_when_layers_run_concurrently(spark, odd_bank):
    report = run_layers_concurrently(spark, odd_bank).collect()
    assert [(row.complete, row.ownerless_facts) for row in report] == [(True, 0)] * 3
    landed_counts = {
        table.name: df.count() for table, df in read_all_landed(spark, odd_bank).items()
    }
    assert all(row.raw_rows > landed_counts[row.source_table] for row in report)
    assert spark.streams.active == []


def test_load_between_layers_creates_no_orphan_facts(spark, monkeypatch):
    def load_account_with_transaction(row_id: int) -> None:
        transaction = {
            "id": row_id,
            "account_id": row_id,
            "created_at": f"2026-01-0{row_id}T00:00:00Z",
        }
        load(
            warehouse,
            {ACCOUNTS: {"id": row_id, "customer_id": 9}, TRANSACTIONS: transaction},
        )

    warehouse = Warehouse.temporary(spark)
    load_account_with_transaction(1)
    monkeypatch.setattr(
        daily,
        "_merge_histories",
        lambda _, get_staged, *__: (
            get_staged(ACCOUNTS),
            load_account_with_transaction(2),
        ),
    )
    run_daily(warehouse, REPORT_TIME, ["snapshots", "facts"])
    run_daily(warehouse, LATER, ["facts"])
    assert collect_sorted_rows(
        warehouse.tables[FACT_TABLE].read(), "transaction_id", "customer_id"
    ) == [("1", "9"), ("2", "9")]


def test_pinned_snapshot_excludes_partial_load(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.tables[ACCOUNTS] = make_fail_once_table(
        warehouse.raw.tables[ACCOUNTS]
    )
    with pytest.raises(PlannedFailure):
        load(warehouse, {ACCOUNTS: {"id": 1}, TRANSACTIONS: {"id": 1, "account_id": 1}})
    assert (
        warehouse.images(TRANSACTIONS).count(),
        warehouse.pinned().images(TRANSACTIONS).count(),
    ) == (1, 0)


def test_load_complete_resumes_after_full_refresh_and_is_unaffected_by_compaction(
    spark, monkeypatch
):
    monkeypatch.setattr("cdcmart.storage.table.COMPACT_EVERY", 2)
    warehouse = Warehouse.temporary(spark)
    for day, (transaction_id, status) in enumerate(
        [(1, "PENDING"), (2, "PENDING"), (3, "FAILED"), (2, "COMPLETED")], 1
    ):
        load(warehouse, {TRANSACTIONS: {"id": transaction_id, "status": status}})
        load_facts = facts.load_complete if day > 1 else facts.load_full
        run_daily(warehouse, LATER.replace(day=day), ["facts"], load_facts=load_facts)
    fact_rows = collect_sorted_rows(
        warehouse.tables[FACT_TABLE].read(),
        "transaction_id",
        "status",
        F.day("load_timestamp"),
    )
    assert fact_rows == [("1", "PENDING", 2), ("2", "COMPLETED", 4), ("3", "FAILED", 3)]


def test_oversized_amount_is_reported_or_rejected_never_silently_dropped(spark):
    warehouse = Warehouse.temporary(spark)
    for transaction_id, amount in enumerate([1e40, 2.5]):
        load(warehouse, {TRANSACTIONS: {"id": transaction_id, "amount": amount}})
    run_daily(warehouse, LATER, ["facts"])
    assert collect_sorted_rows(
        run_report(warehouse.tables, LATER), "row_count", "money_total", "huge_values"
    ) == [(2, 2.5, 1)]
    exact_warehouse = Warehouse(
        spark, warehouse.root, warehouse.namespace, exact_money=True
    )
    assert collect_sorted_rows(exact_warehouse.set_aside(TRANSACTIONS), "amount") == [
        (1e40,)
    ]
    assert collect_sorted_rows(
        exact_warehouse.images(TRANSACTIONS), "amount"
    ) == collect_sorted_rows(
        exact_warehouse.staging_view(TRANSACTIONS, LATER), "amount"
    )
    with pytest.raises(PySparkException, match="too large amount"):
        Warehouse(spark, warehouse.root, exact_money=True, strict=True).images(
            TRANSACTIONS
        ).collect()


def test_published_views_reflect_loads_from_another_process(spark):
    warehouse = Warehouse.temporary(spark)
    reader_session = spark.newSession()
    run_daily(warehouse, LATER, ["staging"])
    for account_id in (1, 2):
        load(Warehouse(spark, warehouse.root), {ACCOUNTS: {"id": account_id}})
        assert (
            reader_session.table(f"{warehouse.namespace}.stage_accounts").count()
            == account_id
        )


def test_resync_leaves_only_extra_ids_and_keeps_staging_views_consistent(
    spark, odd_bank
):
    warehouse, landing = create_loaded_warehouse(spark, odd_bank, with_feed=False)
    extracts = read_all_extracts(spark, odd_bank)
    resync(warehouse, landing, extracts, EXTRACT_TIME, LATER)
    correction_count = landing.images().count()
    remaining_diffs = resync(warehouse, landing, extracts, EXTRACT_TIME, LATER)
    assert landing.images().count() == correction_count > 0
    for table in TABLES:
        assert set(collect_sorted_rows(remaining_diffs[table], "problem")) <= {
            ("extra",)
        }
        assert collect_sorted_rows(
            warehouse.staging_view(table, LATER)
        ) == collect_sorted_rows(
            build_staging_view(warehouse.images(table), table, LATER)
        )


def test_expire_removes_exactly_the_versions_past_retention(spark, odd_bank):
    run_metrics = (
        connect_duckdb(odd_bank).sql(get_expected_sql(daily_warehouse_run)).fetchall()
    )
    expected = {
        (name, run_time): (row_count, open_count, money_total)
        for run_time, name, row_count, _, _, open_count, money_total in run_metrics
    }
    report = expire_table_versions(spark, odd_bank).collect()
    assert len(report) == 30
    for row in report:
        assert row.retained == (row.run_time >= RUNS[row.pass_no].time)
        assert row[4:7] == (
            expected[row.table_name, row.run_time] if row.retained else (None,) * 3
        )
        retained_counts = [
            expected[row.table_name, run.time][0] for run in RUNS[row.pass_no :]
        ]
        assert (
            row.stored_rows == sum(retained_counts)
            if "mart" in row.table_name
            else row.stored_rows >= retained_counts[-1]
        )


def test_daily_runs_continue_after_version_expiry(spark):
    warehouse = Warehouse.temporary(spark)
    for day in (1, 2, 3):
        load(warehouse, {ACCOUNTS: {"id": 1, "balance": day}})
        run_daily(warehouse, LATER.replace(day=day), ["staging", "snapshots"])
        warehouse.expire(timedelta(0), LATER.replace(day=day, hour=1))
    history_df = (
        Warehouse(spark, warehouse.root).tables[HISTORY_TABLES[ACCOUNTS]].read()
    )
    assert collect_sorted_rows(history_df, "balance") == [(1.0,), (2.0,), (3.0,)]
