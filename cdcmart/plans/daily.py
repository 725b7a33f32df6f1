"""The daily warehouse run: staging views, then history tables, then facts, then marts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping
from datetime import datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from cdcmart.functions.money import exceeds_sum_limit, total
from cdcmart.functions.times import at
from cdcmart.operators.latest import union_by_name
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import ACCOUNTS, TABLES, TRANSACTIONS, SourceTable
from cdcmart.storage.table import Table
from cdcmart.warehouse import facts, history, marts
from cdcmart.warehouse.catalog import FACT_TABLE, HISTORY_TABLES, MART_TABLES, Warehouse
from cdcmart.warehouse.staging import build_staging_view

logger = logging.getLogger(__name__)

LAYERS = ("staging", "snapshots", "facts", "marts")

# Returns the staging view for a source table.
StagingViews = Callable[[SourceTable], DataFrame]


def run_daily(
    warehouse: Warehouse,
    run_time: datetime,
    layers: Collection[str] = LAYERS,
    *,
    load_facts: facts.FactLoader = facts.load_past_watermark,
    refuse_duplicates: bool = False,
    retries: int = 0,
    retry_delay: timedelta = timedelta(0),
) -> None:
    """Run the selected layers in dependency order, leaving other tables unchanged.

    All layers read the raw tables as of the last load that completed before the run started.

    A failed layer is retried up to `retries` times, after which the run aborts. History and fact
    tables record the run time with their rows, so a retry, in this call or a later one, skips the
    tables already completed. `load_facts` may also be `load_complete`, `load_with_lookback` or
    `load_full`. With `refuse_duplicates`, every merge validates that its source keys are unique.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers {sorted(unknown)}; choose from {LAYERS}")
    if refuse_duplicates and load_facts is not facts.load_full:
        load_facts = partial(load_facts, refuse_duplicates=True)
    live, warehouse = warehouse, warehouse.pinned()
    for table in TABLES if warehouse.exact_money else ():
        if count := warehouse.set_aside(table).count():
            logger.warning(
                "%d raw rows of %s are set aside, because their money is too large",
                count,
                table.name,
            )
    staged = cache(
        lambda table: build_staging_view(warehouse.images(table), table, run_time)
    )
    steps = {
        "staging": partial(_refresh_staging, live, warehouse),
        "snapshots": partial(
            _merge_histories, warehouse, staged, run_time, refuse_duplicates
        ),
        "facts": partial(_merge_facts, warehouse, staged, run_time, load_facts),
        "marts": partial(_rebuild_marts, warehouse),
    }
    for layer in LAYERS:
        if layer in layers:
            _with_retries(
                steps[layer],
                f"layer {layer} of the run at {run_time}",
                retries,
                retry_delay,
            )
    warehouse.record_run(run_time)


def _with_retries(
    step: Callable[[], None], name: str, retries: int, delay: timedelta
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            step()
        except Exception as error:
            if not retries_left:
                raise
            logger.warning("%s failed and will be retried: %r", name, error)
            time.sleep(delay.total_seconds())
        else:
            logger.info("%s is done", name)
            return


def _refresh_staging(live: Warehouse, pinned: Warehouse) -> None:
    # Transactions have about one version each, so they don't benefit from compaction.
    steps = [partial(pinned.condense, table) for table in HISTORY_TABLES]
    run_in_parallel(
        live.spark,
        steps if live.has_staging_views() else [*steps, live.publish_staging],
    )


def _merge_histories(
    warehouse: Warehouse,
    staged: StagingViews,
    run_time: datetime,
    refuse_duplicates: bool,
) -> None:
    def merge(table: SourceTable) -> None:
        history.snapshot(
            warehouse.tables[HISTORY_TABLES[table]],
            staged(table),
            table,
            run_time,
            refuse_duplicates,
        )

    run_in_parallel(
        warehouse.spark, [partial(merge, table) for table in HISTORY_TABLES]
    )


def _merge_facts(
    warehouse: Warehouse,
    staged: StagingViews,
    run_time: datetime,
    load: facts.FactLoader,
) -> None:
    load(
        warehouse.tables[FACT_TABLE],
        warehouse.images(TRANSACTIONS),
        staged(ACCOUNTS),
        run_time,
    )


def _rebuild_marts(warehouse: Warehouse) -> None:
    def rebuild(table: SourceTable) -> None:
        versions = warehouse.tables[HISTORY_TABLES[table]].read()
        warehouse.tables[MART_TABLES[table]].replace(
            marts.DIMENSION_BUILDERS[table](versions)
        )

    run_in_parallel(warehouse.spark, [partial(rebuild, table) for table in MART_TABLES])


def run_report(tables: Mapping[str, Table], run_time: datetime) -> DataFrame:
    """Return control totals for the warehouse `tables` as of this call, even if evaluated later.

    `new_rows` counts the rows added by the run at `run_time`. `money_total` sums the open balances,
    or all fact amounts, excluding values over the sum limit, which are counted in `huge_values`.
    """
    return union_by_name(
        _compute_control_totals(
            tables[name].read(), table, *period_columns, run_time
        ).select(at(run_time).alias("run_time"), lit(name).alias("table_name"), "*")
        for table_names, period_columns in [
            (HISTORY_TABLES, ("valid_from", "valid_to")),
            ({TRANSACTIONS: FACT_TABLE}, ("load_timestamp", None)),
            (MART_TABLES, ("effective_from", "effective_to")),
        ]
        for table, name in table_names.items()
        if name in tables and tables[name].exists()
    )


def _compute_control_totals(
    rows: DataFrame, table: SourceTable, start: str, end: str | None, run_time: datetime
) -> DataFrame:
    is_open = col(end).isNull() if end else None
    return rows.agg(
        F.count("*").alias("row_count"),
        count_distinct(table.key).alias("id_count"),
        count_if(col(start) == at(run_time)).alias("new_rows"),
        (count_if(is_open) if end else lit(None)).cast("bigint").alias("open_rows"),
        (total(table.money, is_open) if table.money else lit(None))
        .cast("double")
        .alias("money_total"),
        count_if(exceeds_sum_limit(table.money) if table.money else lit(False)).alias(
            "huge_values"
        ),
        F.max(start).alias("latest_stamp"),
    )
