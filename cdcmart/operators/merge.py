"""Key-based merges and upserts that write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
)

from cdcmart.operators.joins import lookup_join
from cdcmart.storage.scratch import held_with, materialize_with_metric
from cdcmart.storage.table import WRITE_ID_COLUMN, HighWaterMarks, Progress, Table

# Session config key: the maximum number of keys that a merge broadcasts.
BROADCAST_KEYS = "spark.cdcmart.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = 1_000_000
_MAX_KEY = "highest_key"

# Takes the existing rows for the updated keys and the updates, and returns the merged rows.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class DuplicateKeyError(ValueError):
    """Raised on a unique key violation. `clashes` holds each duplicate key and its `occurrences`."""

    def __init__(self, duplicates: DataFrame, count: int) -> None:
        super().__init__(
            f"{count} keys come more than once, for example: {duplicates.take(5)}"
        )
        self.clashes = duplicates


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` unchanged, or raise `DuplicateKeyError` if a non-null key is duplicated.

    The check costs a shuffle. Staged rows are always unique.
    """
    key_counts = (
        df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("occurrences"))
    )
    duplicates, count = materialize_with_metric(
        key_counts.where("occurrences > 1"), F.count("*")
    )
    if count:
        raise DuplicateKeyError(duplicates, count)
    return df


def upsert(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    progress: Progress | None = None,
    **options: Any,
) -> None:
    """Run a `merge` that inserts new rows and fully replaces matching ones."""
    merge(table, updates, keys, lambda _, incoming: incoming, progress, **options)


def merge(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    combine: CombineFn,
    progress: Progress | None = None,
    *,
    partitions: Collection[str] | None = None,
    refuse_duplicates: bool = False,
    marks: HighWaterMarks | None = None,
) -> None:
    """Merge updates, which must be unique on `keys`, into a table. Null keys never match.

    New rows are appended and the rows they replace are marked as superseded, so no other row is
    rewritten and a key may change partition. Updates whose first key is a number above the stored
    maximum are known to be inserts. Only the remaining updates require a scan of the stored keys,
    limited to `partitions` if given. If there are few of them, their keys are broadcast to avoid
    shuffling the stored keys.
    """
    if table.has_applied(progress):
        return
    if refuse_duplicates:
        require_unique(updates, keys)
    if not table.exists():
        table.write(combine(updates.limit(0), updates), (), progress, marks)
        return

    table.tidy()
    int_key = col(keys[0]).try_cast("bigint")
    marks = {**table.marks, **(marks or {})}
    max_key = (
        marks[_MAX_KEY]
        if _MAX_KEY in marks
        else table.read().agg(F.max(int_key)).first()[0]
    )
    may_exist = coalesce(int_key <= max_key, col(keys[0]).isNotNull())
    key_stats = array(
        count_if(may_exist), F.min(int_key), greatest(F.max(int_key), lit(max_key))
    )
    with held_with(updates, key_stats) as (incoming, (lookup_count, min_key, max_key)):
        lookup_keys = incoming.where(may_exist).select(*keys)
        if lookup_count <= int(
            table.spark.conf.get(BROADCAST_KEYS, str(_DEFAULT_BROADCAST_KEYS))
        ):
            lookup_keys = broadcast(lookup_keys)
        stored = table.read_with_origin(partitions if lookup_count else ()).where(
            int_key.isNull() | (int_key >= min_key)
        )
        matched = lookup_join(stored, lookup_keys, keys, "left_semi")
        merged = combine(matched.drop(WRITE_ID_COLUMN), incoming)
        table.supersede(
            matched if lookup_count else None,
            keys,
            merged,
            progress,
            marks | {_MAX_KEY: max_key},
        )
