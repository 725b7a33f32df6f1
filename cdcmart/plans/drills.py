"""Planned failures, for rehearsing recovery on real data before it is needed."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cdcmart.ingest.landing import Landing
from cdcmart.storage.table import Table
from cdcmart.warehouse.catalog import Warehouse


class PlannedFailure(RuntimeError):
    """The failure that a drill causes."""


class _FailOnceTable(Table):
    """A table whose next write dies with its files on storage, before they become part of it."""

    armed = True

    def _write_folders(self, rows: DataFrame) -> list[str]:
        folders = super()._write_folders(rows)
        if self.armed:
            self.armed = False
            raise PlannedFailure(f"while writing {self.path}")
        return folders


def make_fail_once_table(table: Table) -> Table:
    return _FailOnceTable(table.spark, table.path, table.partitioning)


def fail_next_write(warehouse: Warehouse, names: Collection[str]) -> None:
    """Make the next write to each of the named tables fail halfway."""
    for name in names:
        warehouse.tables[name] = make_fail_once_table(warehouse.tables[name])


def crash_landing(landing: Landing, feed: DataFrame, run_no: int | None = None) -> None:
    """Land the next batch, if there is one, and die before the stream records it as done."""

    def crash(name: str, counts: dict[str, int]) -> None:
        raise PlannedFailure(f"after writing batch {name}: {counts}")

    try:
        landing.start(feed, run_no=run_no, on_batch=crash).awaitTermination()
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise
