"""Resync a warehouse from a database extract to recover changes lost by CDC."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from cdcmart.functions.times import at
from cdcmart.ingest.landing import Landing
from cdcmart.operators.merge import upsert
from cdcmart.parallel import run_in_parallel
from cdcmart.plans.daily import run_daily
from cdcmart.quality.reconcile import find_row_differences
from cdcmart.schema import TRANSACTIONS, SourceTable
from cdcmart.storage.scratch import materialize_with_metric
from cdcmart.storage.table import Table
from cdcmart.warehouse.catalog import Warehouse
from cdcmart.warehouse.facts import (
    FACT_COLUMNS,
    FACT_KEY,
    load_past_watermark,
    with_owner,
)
from cdcmart.warehouse.staging import build_staging_view

Extracts = Mapping[SourceTable, DataFrame]


def find_differences(
    warehouse: Warehouse, extracts: Extracts
) -> dict[SourceTable, DataFrame]:
    """Compare each table's staged rows with its extract and return the materialized `find_row_differences` results."""
    warehouse = warehouse.pinned()

    def compare(table: SourceTable) -> DataFrame:
        return materialize_with_metric(
            find_row_differences(warehouse.images(table), extracts[table], table),
            count("*"),
        )[0]

    return dict(
        zip(
            extracts,
            run_in_parallel(
                warehouse.spark, [partial(compare, table) for table in extracts]
            ),
        )
    )


def resync(
    warehouse: Warehouse,
    landing: Landing,
    extracts: Extracts,
    taken_at: datetime,
    run_time: datetime,
) -> dict[SourceTable, DataFrame]:
    """Land the source row for each missing or mismatched id, execute a daily run, and return the differences found.

    A correction supersedes all rows with its id that arrived before the extract was taken, regardless of
    their `created_at`. Superseded rows remain in raw. The run upserts every corrected transaction into the facts,
    in addition to those past the watermark. Repeating the call with the same extract lands no new rows.
    """
    differences = find_differences(warehouse, extracts)
    ids_to_correct = {
        table: rows.where("problem != 'extra'").selectExpr("row_id AS id")
        for table, rows in differences.items()
    }
    for table, ids in ids_to_correct.items():
        corrections = ids.select(
            col("id").alias("corrected_id"), at(taken_at).alias("corrected_at")
        )
        warehouse.corrections[table].append(corrections, taken_at.isoformat())
    source_rows = {
        table: extracts[table].join(ids, "id", "left_semi")
        for table, ids in ids_to_correct.items()
    }
    landing.seed(source_rows, taken_at, "resync")
    warehouse.raw.load(landing.root)
    warehouse.publish_staging()

    def load_facts_with_corrections(
        facts: Table, images: DataFrame, accounts: DataFrame, run_time: datetime
    ) -> None:
        corrections = (
            warehouse.corrections[TRANSACTIONS]
            .read()
            .where(col("corrected_at") == at(taken_at))
        )
        corrected = images.join(corrections, expr("id = corrected_id"), "left_semi")
        load_past_watermark(facts, images, accounts, run_time)
        upsert(
            facts,
            with_owner(
                build_staging_view(corrected, TRANSACTIONS, run_time), accounts
            ).select(*FACT_COLUMNS),
            FACT_KEY,
        )

    run_daily(warehouse, run_time, load_facts=load_facts_with_corrections)
    return differences
