"""Replicas of source tables, initialized from an extract and updated from the CDC log.

Each row stores the log position of its latest change, and deleted rows are kept as tombstones.
Merges are therefore idempotent and order-independent: a stale change never overwrites a newer one or
restores a deleted row. Extract rows have a null log position, so any change supersedes them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from cdcmart.functions.times import at
from cdcmart.operators.latest import latest_per_key, union_by_name
from cdcmart.operators.merge import merge
from cdcmart.schema import LOG_ORDER, SourceTable
from cdcmart.storage.table import Progress, Table

_LOG_POSITION_TYPES = {
    "lsn": "bigint",
    "broker_time": "timestamp_ntz",
    "msg_partition": "int",
    "msg_offset": "bigint",
}


def from_extract(extract: DataFrame, table: SourceTable) -> DataFrame:
    """Convert extract rows to the typed change schema, with a null log position."""
    return extract.select(
        col("id").alias(table.key),
        *(
            col(name).cast("double") if name == table.money else name
            for name in table.value_columns
        ),
        lit(False).alias("is_deleted"),
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in _LOG_POSITION_TYPES.items()
        ),
    )


def apply_changes(
    replica: Table,
    changes: DataFrame,
    key: str,
    progress: Progress | None = None,
    partitions: Collection[str] | None = None,
) -> None:
    """Upsert the latest change for each key in log order, replacing the entire row.

    If the replica's partitioning is derived from the key, pass the affected `partitions` to avoid
    scanning the others.
    """

    def deduplicate(*dfs: DataFrame) -> DataFrame:
        return latest_per_key(union_by_name(dfs), [key], LOG_ORDER)

    merge(
        replica,
        deduplicate(changes),
        [key],
        deduplicate,
        progress,
        partitions=partitions,
    )


def restore_as_of(
    extract: DataFrame, changes: DataFrame, table: SourceTable, as_of: datetime
) -> DataFrame:
    """Restore the table to a point in time after the extract. Changes with no commit time use their broker time."""
    committed = changes.where(coalesce("commit_time", "broker_time") <= at(as_of))
    latest_rows = latest_per_key(
        union_by_name([from_extract(extract, table), committed]), [table.key], LOG_ORDER
    )
    return latest_rows.where("NOT is_deleted")


def read_active_rows(replica: Table) -> DataFrame:
    return replica.read().where("NOT is_deleted")


def apply_with_soft_deletes(
    replica: Table,
    changes: DataFrame,
    table: SourceTable,
    new_columns: Sequence[str] = (),
    progress: Progress | None = None,
) -> None:
    """Upsert changes like `apply_changes`, but keep the values from each deleted row's last image.

    The replica may be partitioned by any column: a row moves when its partition value changes, and
    partitions with no changed rows are not rewritten. Each of `new_columns` is added to the schema by
    the first batch that has a non-null value for it.
    """
    existing_columns = replica.read(partitions=()).columns if replica.exists() else []
    added_columns = [
        name
        for name in new_columns
        if name in existing_columns or not changes.dropna(subset=name).isEmpty()
    ]
    row_image = struct(*table.value_columns, *added_columns)
    log_position = struct(*LOG_ORDER)

    def deduplicate(df: DataFrame) -> DataFrame:
        """Return one row per key. For deleted rows, `image_position` is the log position of the retained values."""
        stored_position = (
            col("image_position") if "image_position" in df.columns else lit(None)
        )
        image_position = when(col("is_deleted"), stored_position).otherwise(
            log_position
        )
        return (
            df.groupBy(table.key)
            .agg(
                max_by(row_image, image_position).alias("image"),
                F.max(struct(*LOG_ORDER, "is_deleted")).alias("last"),
                F.max(image_position).alias("image_position"),
            )
            .select(table.key, "image.*", "last.*", "image_position")
        )

    merge(
        replica,
        deduplicate(changes),
        [table.key],
        lambda existing, incoming: deduplicate(union_by_name([existing, incoming])),
        progress,
    )
    replica.fold()
