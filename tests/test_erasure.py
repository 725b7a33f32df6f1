"""Customer erasure covers every file, persists across later loads and runs, and can resume after a crash."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cdcmart import cli
from cdcmart.ingest.landing import Landing
from cdcmart.ingest.revisions import LandedFiles
from cdcmart.plans import drills
from cdcmart.plans.daily import run_daily
from cdcmart.plans.erasure import erase_customers
from cdcmart.schema import CUSTOMERS
from cdcmart.warehouse.catalog import MART_TABLES, Warehouse
from tests.compare import collect_sorted_rows

FIRST, SECOND, REQUEST, LATER = (datetime(2026, 1, day) for day in (1, 2, 3, 4))
LAYERS = ["staging", "snapshots", "marts"]

# Synthetic customers. Every value that must be erased starts with "gone".
ROWS = [
    (1, 1, "gone-first", "gone-last", "gone-old@example.test", None, "a", FIRST),
    (2, 2, "Kim", "Stay", "kim@example.test", None, "a", FIRST),
    (3, 1, "gone-first", None, "", None, "b", SECOND),
    (4, None, "Nobody", None, "", None, "b", SECOND),
    (5, None, None, "gone-alias", "gone-old@example.test", None, "b", SECOND),
]


def find_files_containing(text: str, root: Path) -> list[Path]:
    return [
        file
        for file in root.rglob("*.parquet")
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_resumes_after_crash_and_persists_across_reloads(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), "erased")
    landed_files = LandedFiles(spark, f"{tmp_path}/landing", CUSTOMERS)
    for day in (FIRST, SECOND):
        landed_files.add(
            spark.createDataFrame(
                [row for row in ROWS if row[-1] == day], CUSTOMERS.landed_schema
            )
        )
        warehouse.raw.load(landed_files.root)
        run_daily(warehouse, day, LAYERS)

    def inject_failure(*args):
        raise drills.PlannedFailure

    with monkeypatch.context() as patch, pytest.raises(drills.PlannedFailure):
        patch.setattr(warehouse.raw, "revise", inject_failure)
        erase_customers(warehouse, landed_files, 1, REQUEST)
    report, undeleted_paths = erase_customers(warehouse, landed_files, 1, REQUEST)
    expected = [
        (1, store, date(2026, 1, day), row_count, value_count, *totals)
        for store, totals in (
            ("history", (4, 3)),
            ("landing", (5, 5)),
            ("mart", (4, 3)),
            ("raw", (5, 5)),
        )
        for day, row_count, value_count in ((1, 1, 3), (2, 2, 4))
    ]
    assert collect_sorted_rows(report) == expected
    assert not undeleted_paths and not find_files_containing("gone", tmp_path)
    assert sorted(
        file.parent.name for file in tmp_path.glob("landing/**/*.parquet")
    ) == [
        "date=2026-01-01",
        "date=2026-01-02",
    ]

    files_before = set(tmp_path.rglob("*.parquet"))
    assert (
        collect_sorted_rows(
            erase_customers(warehouse, landed_files, [1], REQUEST).report
        )
        == expected
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before

    reopened = Warehouse(spark, str(tmp_path), "erased")
    reopened.raw.load(landed_files.root)
    run_daily(reopened, LATER, LAYERS)
    assert reopened.raw.read(CUSTOMERS).count() == len(
        ROWS
    ) and not find_files_containing("gone", tmp_path)
    mart_df = (
        reopened.tables[MART_TABLES[CUSTOMERS]].read().dropna(subset="customer_id")
    )
    assert collect_sorted_rows(mart_df, "customer_id", "first_name") == [
        ("1", None),
        ("1", None),
        ("2", "Kim"),
    ]


def test_erase_lists_files_from_previous_runs_without_deleting_them(
    spark, tmp_path, capsys
):
    landing = Landing(spark, f"{tmp_path}/landing")
    landing.seed(
        {
            CUSTOMERS: spark.createDataFrame(
                [row[1:6] for row in ROWS[:2]], CUSTOMERS.extract_schema
            )
        },
        FIRST,
    )
    Warehouse(spark, str(tmp_path)).raw.load(landing.root)
    pii_files = find_files_containing("gone", tmp_path)

    cli.main(
        [
            "erase",
            "--root",
            str(tmp_path),
            "--namespace",
            "listed",
            "--requested-at",
            str(REQUEST),
            "1",
        ]
    )
    listed_paths = [
        line.removeprefix("file:") for line in capsys.readouterr().out.splitlines()
    ]
    assert pii_files and sorted(find_files_containing("gone", tmp_path)) == sorted(
        pii_files
    )
    assert all(
        any(file.is_relative_to(path) for path in listed_paths) for file in pii_files
    )

    raw_df = Warehouse(spark, str(tmp_path)).raw.read(CUSTOMERS)
    assert not any(
        path in file for file in raw_df.inputFiles() for path in listed_paths
    )
    images = sorted(
        (json.loads(text) for (text,) in raw_df.selectExpr("to_json(v)").collect()),
        key=lambda image: image["id"],
    )
    assert images == [
        dict.fromkeys(CUSTOMERS.columns) | {"id": 1},
        dict(zip(CUSTOMERS.columns, ROWS[1][1:6])),
    ]
    assert len(find_files_containing("Kim", tmp_path / "landing")) == 2
