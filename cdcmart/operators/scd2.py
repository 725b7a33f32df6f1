"""Type 2 slowly changing dimensions (SCD2): one row per version of a key, with its validity period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from cdcmart.functions.rules import first_match
from cdcmart.functions.times import at


def apply_snapshot(
    open_versions: DataFrame | None,
    current: DataFrame,
    key: str,
    tracked: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Compare the open versions with the current snapshot, and return the rows that replace them.

    `current` must be unique on `key`. A new key opens a version. A change in a `tracked` column closes
    the open version and opens another. Any other version is left unchanged, even if its key is
    absent; to close it, flag its row in a boolean column `is_deleted`. Null keys never match.
    The result has the snapshot's data columns plus `valid_from`, `valid_to` and `end_reason`.
    """
    data_columns = [column for column in current.columns if column != "is_deleted"]
    is_deleted = col("is_deleted") if "is_deleted" in current.columns else lit(False)
    new_versions = current.withColumn("valid_from", at(run_time))
    version_columns = [*data_columns, "valid_from"]
    null_end_reason = lit(None).cast("string").alias("end_reason")
    if open_versions is None:
        return new_versions.where(~is_deleted).select(
            *version_columns, at(None).alias("valid_to"), null_end_reason
        )

    old, new = col("old"), col("new")
    joined = open_versions.select(key, struct(*version_columns).alias("old")).join(
        new_versions.select(
            key, struct(*version_columns).alias("new"), is_deleted.alias("gone")
        ),
        key,
        "full",
    )
    has_changed = struct(*(old[c].alias(c) for c in tracked)) != struct(
        *(new[c].alias(c) for c in tracked)
    )
    end_reason = first_match(
        {"deleted": col("gone"), "changed": new.isNotNull() & has_changed}
    )
    needs_new_version = ~col("gone") & (old.isNull() | has_changed)
    output_versions = array(
        struct(old.alias("version"), end_reason.alias("end_reason")),
        struct(when(needs_new_version, new).alias("version"), null_end_reason),
    )
    valid_to = when(col("end_reason").isNotNull(), at(run_time))
    return (
        joined.select(inline(output_versions))
        .where(col("version").isNotNull())
        .select("version.*", valid_to.alias("valid_to"), "end_reason")
    )


def collapse_unchanged_states(
    states: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Convert states effective from `valid_from` into versions, dropping those with no `tracked` change.

    Adds `valid_to`. Intended for at most one state per key and day, which keeps window partitions small.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    state = struct(*tracked)
    return (
        states.withColumn("_repeats", state.eqNullSafe(lag(state).over(window)))
        .where("NOT _repeats")
        .drop("_repeats")
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def version_number(key: str) -> Column:
    """Return the 1-based version number within each key, assuming at most one version per key and run."""
    return row_number().over(Window.partitionBy(key).orderBy("valid_from"))


def find_period_violations(history: DataFrame, key: str) -> DataFrame:
    """Return the versions with inconsistent validity periods, with the violation type in `fault`.

    A key's history is valid if it has no `empty_period`, `overlap` or `gap`, and ends in its only
    open version unless the key was deleted.
    """
    valid_to = col("valid_to")
    next_from = col("next_from")
    not_deleted = ~col("end_reason").eqNullSafe("deleted")
    violation = first_match(
        {
            "empty_period": valid_to <= col("valid_from"),
            "overlap": next_from.isNotNull()
            & (valid_to.isNull() | (valid_to > next_from)),
            "gap": not_deleted & (valid_to < next_from),
            "no_open_version": not_deleted & next_from.isNull() & valid_to.isNotNull(),
        }
    )
    return (
        history.where(col(key).isNotNull())
        .withColumn(
            "next_from",
            lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")),
        )
        .select(key, "valid_from", "valid_to", violation.alias("fault"))
        .where(col("fault").isNotNull())
    )
