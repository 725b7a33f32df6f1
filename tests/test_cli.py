"""End-to-end tests that run the CLI commands in the same order as a deployment."""

from __future__ import annotations

import shutil
import signal
import threading
import time
from datetime import datetime
from pathlib import Path

import pytest

from cdcmart.cli import main
from cdcmart.ingest.landing import Landing
from cdcmart.quality.rulebook import read_violations
from cdcmart.registry import discover_queries
from cdcmart.schema import ACCOUNTS, FEED_SCHEMA
from cdcmart.sources.datasets import read_feed
from cdcmart.storage.table import Table
from cdcmart.streaming.mirrors import LatestAccounts
from cdcmart.warehouse.catalog import Warehouse


@pytest.fixture
def inbox(spark, tmp_path, odd_bank) -> str:
    read_feed(spark, odd_bank).write.parquet(str(tmp_path / "inbox"))
    return str(tmp_path / "inbox")


def test_pipeline_publishes_tables_from_extract_and_feed(
    spark, tmp_path, odd_bank, inbox, capsys
):
    root_args = ["--root", str(tmp_path / "bank")]
    main(["seed", *root_args, "--data", odd_bank, "--taken-at", "2026-03-01"])
    main(["land", *root_args, "--feed-folder", inbox])
    main(["load", *root_args])
    main(
        [
            "daily",
            *root_args,
            "--run-time",
            "2026-03-08",
            "--namespace",
            "from_the_command_line",
        ]
    )
    main(["stream", "latest-accounts", *root_args, "--feed-folder", inbox])
    main(["stream", "transaction-facts", *root_args, "--feed-folder", inbox])

    assert "fact_transactions_incremental" in capsys.readouterr().out
    assert (
        spark.table("from_the_command_line.accounts_mart")
        .where("account_id = '777' AND is_current")
        .count()
        == 1
    )
    assert (
        spark.table("from_the_command_line_raw.accounts")
        .where("v:id::string = '777'")
        .count()
        == 1
    )
    assert (
        LatestAccounts(spark, f"{root_args[1]}/streams/latest-accounts")
        .result()
        .where("account_id = 7")
        .count()
        == 1
    )
    assert (
        Table(spark, f"{root_args[1]}/streams/transaction-facts/facts")
        .read()
        .dropna(subset="customer_id")
        .count()
        > 0
    )


def test_flow_with_exact_money_followed_by_lookback_run(spark, tmp_path, inbox):
    common_args = [
        "--root",
        str(tmp_path / "bank"),
        "--namespace",
        "in_one_go",
        "--exact-money",
    ]
    main(["flow", *common_args, "--feed-folder", inbox, "--run-time", "2026-03-08"])
    initial_count = spark.table("in_one_go.fact_transactions_incremental").count()
    main(
        [
            "daily",
            *common_args,
            "--run-time",
            "2026-03-09",
            "--layers",
            "facts",
            "--lookback-hours",
            "48",
        ]
    )

    facts_df = spark.table("in_one_go.fact_transactions_incremental")
    assert dict(facts_df.dtypes)["amount"] == "decimal(18,2)"
    assert (
        0
        < facts_df.where("day(load_timestamp) = 9").count()
        < facts_df.count()
        == initial_count
    )


def test_land_processes_pending_files_on_sigint(spark, tmp_path, odd_bank):
    feed_dir = tmp_path / "inbox"
    feed_dir.mkdir()

    def copy_feed_and_interrupt():
        while not any(
            "Waiting" in query.status["message"] for query in spark.streams.active
        ):
            time.sleep(0.2)
        shutil.copy(f"{odd_bank}/change_feed.parquet", feed_dir)
        signal.raise_signal(signal.SIGINT)

    threading.Thread(target=copy_feed_and_interrupt, daemon=True).start()
    main(
        [
            "land",
            "--root",
            str(tmp_path),
            "--feed-folder",
            str(feed_dir),
            "--every",
            "1 day",
        ]
    )
    assert Landing(spark, str(tmp_path / "landing")).images().count() > 0


def test_check_reports_violations_in_loaded_data(spark, tmp_path):
    # Synthetic accounts that violate the data quality rules.
    images = [
        '"id":1,"account_type":"GOLD","balance":5',
        '"id":2,"account_type":"SAVINGS","balance":-1',
    ]
    values = [
        f'{{"payload":{{"after":{{{image},"customer_id":9,"currency":"USD"}}}}}}'.encode()
        for image in images
    ]
    feed_rows = [
        (ACCOUNTS.topic, 0, offset, datetime(2026, 3, 1), None, value)
        for offset, value in enumerate(values)
    ]
    spark.createDataFrame(feed_rows, FEED_SCHEMA).write.parquet(str(tmp_path / "inbox"))
    root_args = ["--root", str(tmp_path / "bank")]
    for command in (
        ["land", "--feed-folder", str(tmp_path / "inbox")],
        ["load"],
        ["check"],
    ):
        main([*command, *root_args])
    violations = (
        read_violations(Warehouse(spark, root_args[1])).select("id", "rule").collect()
    )
    assert sorted(violations) == [
        (1, "accepted"),
        (1, "reference"),
        (2, "money"),
        (2, "reference"),
    ]


def test_recovery_reports_and_maintenance_run_on_same_warehouse(
    spark, tmp_path, odd_bank, inbox, capsys
):
    root_args = ["--root", str(tmp_path / "bank")]
    namespace_args = ["--namespace", "kept_up"]
    merge_args = ["--complete", "--refuse-duplicates"]
    main(
        [
            "flow",
            *root_args,
            *namespace_args,
            *merge_args,
            "--feed-folder",
            inbox,
            "--run-time",
            "2026-03-08",
        ]
    )
    main(["recover", *root_args, "--data", odd_bank])
    main(
        [
            "resync",
            *root_args,
            *namespace_args,
            "--data",
            odd_bank,
            "--taken-at",
            "2026-03-09",
            "--run-time",
            "2026-03-10",
        ]
    )
    main(["reports", *root_args, "--day", "2026-03-10"])
    assert "customer_overview" in capsys.readouterr().out
    count_before = spark.table("kept_up.fact_transactions_incremental").count()

    main(["tidy", *root_args, *namespace_args, "--now", "2026-04-01"])
    obsolete_paths = capsys.readouterr().out.split()
    assert any("accounts_mart/data" in path for path in obsolete_paths) and all(
        Path(path).exists() for path in obsolete_paths
    )
    assert spark.table("kept_up.fact_transactions_incremental").count() == count_before


def test_query_writes_result_to_output_path(spark, tmp_path, odd_bank):
    main(
        [
            "query",
            "feed_offset_gaps",
            "--data",
            odd_bank,
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).count() > 0


def test_list_prints_all_queries(capsys):
    main(["list"])
    names = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line and not line.startswith(" ")
    ]
    assert names == list(discover_queries())
