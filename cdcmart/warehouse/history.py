"""SCD Type 2 history tables for customers and accounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, md5, when

from cdcmart.functions.times import next_midnight
from cdcmart.operators import scd2
from cdcmart.operators.merge import require_unique
from cdcmart.schema import ACCOUNTS, CUSTOMERS, SourceTable
from cdcmart.storage.scratch import cached
from cdcmart.storage.table import Partitioning, Table
from cdcmart.warehouse.staging import build_daily_states, with_string_ids

# A change to any of these columns creates a new version. An account's currency is not tracked.
TRACKED_COLUMNS = {
    CUSTOMERS: ("first_name", "last_name", "email"),
    ACCOUNTS: ("customer_id", "account_type", "balance"),
}

# Closed versions are immutable, so a run rewrites only the open ones, regardless of the history's size.
BY_OPEN_FLAG = Partitioning.by_flag("is_open", "valid_to IS NULL")
_OPEN_PARTITIONS = ("true",)


class HistoryIntegrityError(ValueError):
    """Raised when a history has gaps, overlaps, or a key without exactly one open version."""


def snapshot(
    history: Table,
    current: DataFrame,
    table: SourceTable,
    run_time: datetime,
    refuse_duplicates: bool = False,
    key: str | None = None,
) -> None:
    """Merge a table's current rows into its history on `key`, which defaults to its ID. Reruns are idempotent."""
    key = key or table.key
    if refuse_duplicates:
        require_unique(current, [key])
    open_versions = history.read(_OPEN_PARTITIONS) if history.exists() else None
    versions = scd2.apply_snapshot(
        open_versions, current, key, TRACKED_COLUMNS[table], run_time
    )
    history.write(
        _with_version_id(versions, table),
        replacing=_OPEN_PARTITIONS,
        progress=run_time.isoformat(),
    )


def build_daily_versions(landed_df: DataFrame, table: SourceTable) -> DataFrame:
    """Build the versions that a daily midnight snapshot would have recorded, for non-null IDs."""
    return scd2.collapse_unchanged_states(
        build_daily_states(landed_df, table), table.key, TRACKED_COLUMNS[table]
    )


def backfill(history: Table, landed_df: DataFrame, table: SourceTable) -> None:
    """Rebuild a history table in one job, in a layout that `snapshot` can update incrementally.

    Validity periods are checked first, and nothing is written if the check fails.
    """
    versions = with_string_ids(build_daily_versions(landed_df, table)).withColumns(
        {
            "load_timestamp": col("valid_from"),
            "end_reason": when(col("valid_to").isNotNull(), "changed"),
        }
    )
    last_run_time = landed_df.agg(next_midnight(F.max("landed_at"))).first()[0]
    with cached(versions):
        if violations := scd2.find_period_violations(versions, table.key).take(5):
            raise HistoryIntegrityError(
                f"the rebuilt history of {table.name} is faulty, for example: {violations}"
            )
        history.rebuild(
            _with_version_id(versions, table),
            last_run_time and last_run_time.isoformat(),
        )


def _with_version_id(versions: DataFrame, table: SourceTable) -> DataFrame:
    return versions.withColumn(
        "version_id", md5(concat_ws("|", table.key, "valid_from"))
    )
