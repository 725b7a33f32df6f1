"""Storage locations and SQL catalog names of the warehouse tables."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cdcmart.functions.fields import decimal_overflow_sql, typed_field_sql
from cdcmart.ingest.raw import RawZone
from cdcmart.operators.latest import union_by_name
from cdcmart.parallel import run_in_parallel
from cdcmart.schema import ACCOUNTS, ARRIVAL_ORDER, CUSTOMERS, TABLES, SourceTable
from cdcmart.storage.log import CommitLog
from cdcmart.storage.scratch import new_scratch_path
from cdcmart.storage.table import ExpiryResult, Table
from cdcmart.storage.views import publish_views, build_select_all_sql
from cdcmart.warehouse.facts import BY_DAY
from cdcmart.warehouse.history import BY_OPEN_FLAG
from cdcmart.warehouse.staging import get_latest_images, build_staging_sql

HISTORY_TABLES = {CUSTOMERS: "snapshot_customers", ACCOUNTS: "snapshot_accounts"}
FACT_TABLE = "fact_transactions_incremental"
MART_TABLES = {CUSTOMERS: "customer_mart", ACCOUNTS: "accounts_mart"}

_TABLE_PARTITIONING = {
    **dict.fromkeys(HISTORY_TABLES.values(), BY_OPEN_FLAG),
    FACT_TABLE: BY_DAY,
    **dict.fromkeys(MART_TABLES.values()),
}

# Matches raw rows superseded by a correction for their ID. Flat rows have no broker time and always count as older.
_CORRECTED_CONDITION = (
    "id = corrected_id AND (broker_time IS NULL OR broker_time < corrected_at)"
)


class Warehouse:
    """Manages the raw tables under `<root>/raw` and the history, fact and mart tables under `<root>/analytics`.

    Monetary values are doubles, as sent by CDC; `exact_money` uses the source's decimal type instead
    and must not change during the warehouse's lifetime. Rows that overflow it are quarantined (see
    `set_aside`), and raw values of the wrong type are staged as null; with `strict`, either fails the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "analytics",
        *,
        exact_money: bool = False,
        strict: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.namespace = namespace
        self.exact_money = exact_money
        self.strict = strict
        self.raw = RawZone(spark, f"{root}/raw")
        self.tables = {
            name: Table(spark, f"{root}/analytics/{name}", spec)
            for name, spec in _TABLE_PARTITIONING.items()
        }
        self.corrections = {
            table: Table(spark, f"{root}/corrections/{table.name}") for table in TABLES
        }
        self.condensed = {
            table: Table(spark, f"{root}/staging/{table.name}") for table in TABLES
        }
        self._runs = CommitLog(spark, f"{root}/analytics/_runs")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique directory and namespace."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"analytics_{uuid.uuid4().hex}"
        )

    def pinned(self) -> Warehouse:
        """Return a copy whose raw tables are pinned to a consistent snapshot, unaffected by later loads."""
        pinned = copy.copy(self)
        pinned.raw = self.raw.pinned()
        return pinned

    def versions(self, table: SourceTable) -> DataFrame:
        """Return all typed raw rows that have not been superseded by a correction."""
        return self._uncorrected(self._typed(table), table)

    def images(self, table: SourceTable) -> DataFrame:
        """Return the rows from `versions` that staging could still select for their ID."""
        compacted = self.condensed[table]
        if not compacted.exists():
            return self.versions(table)
        return self._uncorrected(
            union_by_name([compacted.read(), self._typed(table, compacted.progress)]),
            table,
        )

    def set_aside(self, table: SourceTable) -> DataFrame:
        """Return the raw rows excluded from staging because their monetary value overflows the decimal type."""
        return self.raw.images(table, where=f"NOT {self._usable(table)}")

    def condense(self, table: SourceTable) -> None:
        """Compact the raw rows loaded so far into a table with the top-ranked row per ID.

        A row that has been outranked can never be staged, so results are unaffected. Later runs
        read one row per ID plus the new loads instead of the full history.
        """
        latest_df = get_latest_images(self.images(table), table).select(
            *table.columns, *ARRIVAL_ORDER
        )
        self.condensed[table].replace(
            latest_df, progress=self.raw.tables[table].version
        )

    def publish_staging(
        self, tables: Sequence[SourceTable] = TABLES, run_time: datetime | None = None
    ) -> None:
        """Create the catalog views `<namespace>_raw.<table>`, and `<namespace>.stage_<table>` on top of them.

        The views are not materialized, so later loads are visible immediately. `load_timestamp` is
        `run_time`, or the query time if none is given.
        """

        def create_staging_view(table: SourceTable) -> None:
            fields = [
                typed_field_sql("v", field, self.strict, self.exact_money)
                for field in table.fields
            ]
            raw_view = f"{self.namespace}_raw.{table.name}"
            images_sql = f"(SELECT {', '.join([*fields, *ARRIVAL_ORDER])} FROM {raw_view} WHERE {self._usable(table)})"
            if self.corrections[table].exists():
                images_sql += f" ANTI JOIN ({build_select_all_sql(self.corrections[table])}) ON {_CORRECTED_CONDITION}"
            self._publish(
                {f"stage_{table.name}": build_staging_sql(images_sql, table, run_time)}
            )

        self.raw.publish(f"{self.namespace}_raw", tables)
        run_in_parallel(
            self.spark, [partial(create_staging_view, table) for table in tables]
        )

    def has_staging_views(self) -> bool:
        return all(
            self.spark.catalog.tableExists(f"{self.namespace}.stage_{table.name}")
            for table in TABLES
        )

    def staging_view(self, table: SourceTable, run_time: datetime) -> DataFrame:
        """Publish a table's staging view and return it as a DataFrame."""
        self.publish_staging([table], run_time)
        return self.spark.table(f"{self.namespace}.stage_{table.name}")

    def publish(self) -> None:
        """Publish the current history, fact and mart tables as the catalog views `<namespace>.<table>`."""
        self._publish(
            {
                name: build_select_all_sql(table)
                for name, table in self.tables.items()
                if table.exists()
            }
        )

    def record_run(self, run_time: datetime) -> None:
        """Record each table's version at the end of a run."""
        versions = {name: table.version for name, table in self.tables.items()}
        self._runs.append({"time": run_time.isoformat(), "versions": versions})

    def as_left_by(self, run_time: datetime) -> dict[str, Table]:
        """Return the tables as of the end of a run, omitting those whose version is no longer retained."""
        runs = [
            run["versions"]
            for run in self._runs.after(0)
            if run["time"] == run_time.isoformat()
        ]
        versions = runs[-1].items() if runs else ()
        tables = self.tables
        return {
            name: tables[name].at(version)
            for name, version in versions
            if tables[name].has_version(version)
        }

    def expire(self, retention: timedelta, now: datetime) -> dict[str, ExpiryResult]:
        """Apply `Table.expire` to the versions that a run superseded more than `retention` before `now`."""
        old_runs = [
            run["versions"]
            for run in self._runs.after(0)
            if run["time"] < (now - retention).isoformat()
        ]
        expired = {
            name: table.expire(old_runs[-1][name] if old_runs else 0)
            for name, table in self.tables.items()
        }
        return expired | {
            f"stage_{t.name}": table.expire(table.version - 1)
            for t, table in self.condensed.items()
        }

    def _usable(self, table: SourceTable) -> str:
        exclude_overflow = self.exact_money and table.money and not self.strict
        return (
            f"NOT {decimal_overflow_sql('v', table.money)}"
            if exclude_overflow
            else "true"
        )

    def _typed(self, table: SourceTable, after: int = 0) -> DataFrame:
        return self.raw.images(
            table,
            after,
            self._usable(table),
            strict=self.strict,
            exact_money=self.exact_money,
        )

    def _uncorrected(self, images: DataFrame, table: SourceTable) -> DataFrame:
        corrections = self.corrections[table]
        return (
            images.join(corrections.read(), expr(_CORRECTED_CONDITION), "left_anti")
            if corrections.exists()
            else images
        )

    def _publish(self, statements: dict[str, str]) -> None:
        publish_views(self.spark, self.namespace, f"{self.root}/analytics", statements)
