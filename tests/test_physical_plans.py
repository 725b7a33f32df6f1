"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from cdcmart.ingest import messages
from cdcmart.registry import discover_queries
from cdcmart.runs import REPORT_TIME
from cdcmart.schema import ACCOUNTS, TRANSACTIONS
from cdcmart.sources.datasets import read_feed, read_landed
from cdcmart.storage.scratch import create_scratch_table
from cdcmart.storage.table import Partitioning
from cdcmart.streaming.job import MicroBatch
from cdcmart.warehouse.catalog import Warehouse
from cdcmart.warehouse.facts import get_staged_after
from cdcmart.warehouse.staging import filter_created_since
from tests.compare import final_plan, collect_sorted_rows

FORBIDDEN_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "NestedLoopJoin",
)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the output row count of its Parquet scan. The plan must not contain a shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    "name",
    [
        "stage_accounts",
        "fact_owner_as_of",
        "customer_account_timeline",
        "daily_balance_totals",
        "landing_freshness",
        "account_velocity",
        "round_trip_transfers",
    ],
)
def test_temporal_joins_avoid_cartesian_products_and_python_udfs(spark, odd_bank, name):
    plan = final_plan(discover_queries()[name](spark, odd_bank))
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []


def test_messages_are_parsed_once_and_topic_filter_is_pushed_down(
    spark, configure, odd_bank
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = final_plan(
        messages.parse_typed_changes(read_feed(spark, odd_bank), ACCOUNTS)
    )
    # The second parseJson call only runs for the rare envelopes without a payload wrapper.
    assert plan.count("parseJson") == 2
    assert plan.count('end of message"]') == 1
    assert f"EqualTo(topic,{ACCOUNTS.topic})" in plan


def test_parser_codegen_stays_below_jit_method_size_limit(spark, odd_bank):
    feed_df = read_feed(spark, odd_bank)
    for df in (
        messages.classify_messages(feed_df),
        messages.changes(feed_df),
        messages.parse_typed_changes(feed_df, TRANSACTIONS),
    ):
        with redirect_stdout(StringIO()) as explain_output:
            df.explain("codegen")
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue()),
                )
            )
            < 8000
        )


def test_staging_prunes_unused_variant_fields(spark, configure, odd_bank):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append({ACCOUNTS: read_landed(spark, odd_bank, ACCOUNTS)})
    assert "ReadSchema: struct<v:struct<0:binary>>" in final_plan(
        warehouse.images(ACCOUNTS).select("currency")
    )


def test_watermark_filter_is_pushed_down_for_flat_rows(spark, configure, odd_bank):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    recent_df = get_staged_after(
        read_landed(spark, odd_bank, TRANSACTIONS), datetime(2026, 2, 14), REPORT_TIME
    )
    assert "GreaterThanOrEqual(created_at,2026-02-14T00:00:00)" in final_plan(recent_df)


def test_fact_load_skips_old_raw_rows_interleaved_with_undated_rows(spark):
    created_at_expr = "CASE id % 1000 WHEN 0 THEN NULL WHEN 1 THEN 'infinity' ELSE '2026-01-05T10:00:00Z' END AS created_at"
    null_exprs = [
        f"CAST(NULL AS {field.kind.image_type}) AS {field.name}"
        for field in TRANSACTIONS.fields[1:-1]
    ]
    warehouse = Warehouse.temporary(spark)
    warehouse.raw.append(
        {
            TRANSACTIONS: spark.range(0, 200_000, 1, 1).selectExpr(
                "id", *null_exprs, created_at_expr
            )
        }
    )
    candidates_df = filter_created_since(
        warehouse.images(TRANSACTIONS), datetime(2026, 2, 14)
    )
    assert count_scanned_rows(candidates_df) <= 50_000
    assert candidates_df.count() == 400


def test_key_pushdown_limits_journal_scan_for_small_batch(spark, monkeypatch):
    journal = create_scratch_table(spark, "journal", Partitioning.by_id_range("id"))
    journal.append(spark.range(500_000).selectExpr("id * 7919 % 500000 AS id")).append(
        spark.range(5, 500_000, 490_000)
    )
    batch = MicroBatch(1, journal, after=1)
    assert count_scanned_rows(batch.with_earlier_rows("id")) <= 50_000
    pushdown_rows = collect_sorted_rows(batch.with_earlier_rows("id"), "id")
    monkeypatch.setattr("cdcmart.streaming.job._MAX_PUSHED_KEYS", 1)
    assert (
        collect_sorted_rows(batch.with_earlier_rows("id"), "id")
        == pushdown_rows
        == [(5,), (5,), (490_005,), (490_005,)]
    )
