"""Audit trails derived from each record's landed version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from cdcmart.functions.times import seconds_between
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.median import exact_median
from cdcmart.operators.ordered import OrderedGroups, nearest_non_null, scan
from cdcmart.schema import COMPLETED, FAILED, PENDING, REVERSED
from cdcmart.storage.scratch import eager_checkpoint


def find_field_changes(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare consecutive landed versions of each id and return one row per changed string column.

    `is_revert` flags changes that restore an earlier value of the column.
    """
    versions = (
        landed.where(col("id").isNotNull())
        .select("id", "change_pos", "landed_at", *columns)
        .distinct()
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in columns
    ]
    changes = (
        scan(
            versions,
            ["id"],
            ["change_pos"],
            before={"previous": nearest_non_null(struct(*columns))},
        )
        .where(col("previous").isNotNull())
        .select("id", "change_pos", inline(array(*comparisons)), "landed_at")
        .where("NOT old_value <=> new_value")
    )
    # A change is a revert if and only if its new value is the old value of an earlier change.
    # Wrapping the values in structs makes the join null-safe.
    old_values = changes.groupBy(
        "id", "column_name", expr("struct(old_value AS text) AS value")
    ).agg(F.min("change_pos").alias("first_left"))
    new_values = changes.withColumn("value", expr("struct(new_value AS text)"))
    return lookup_join(new_values, old_values, ["id", "column_name", "value"]).select(
        *changes.columns, expr("coalesce(first_left < change_pos, false) AS is_revert")
    )


def build_transaction_lifecycles(landed: DataFrame) -> DataFrame:
    """Return one row per transaction with the first landing time of each status and the latest status.

    `seconds_pending` is the time from the first pending version to the first completed or failed one.
    """
    status = col("status")
    status_timestamps = [
        F.min(when(status == name, col("landed_at"))).alias(f"{name.lower()}_at")
        for name in (PENDING, COMPLETED, FAILED, REVERSED)
    ]
    last_status = max_by(status, when(status.isNotNull(), col("change_pos")))
    return (
        landed.where(col("id").isNotNull())
        .groupBy(col("id").alias("transaction_id"))
        .agg(
            F.min("landed_at").alias("first_landed"),
            *status_timestamps,
            last_status.alias("last_status"),
        )
        .withColumn(
            "seconds_pending",
            seconds_between("pending_at", least("completed_at", "failed_at")),
        )
    )


def summarize_status_transitions(landed: DataFrame) -> DataFrame:
    """Compute transition counts and median and maximum waits per status pair, measured by landing time."""
    versions = (
        landed.select("id", "change_pos", "landed_at", col("status").alias("to_status"))
        .dropna()
        .distinct()
    )
    transitions = (
        OrderedGroups.of(versions, ["id"], ["change_pos"])
        .scan(before={"from_status": nearest_non_null(col("to_status"))})
        .where("NOT from_status <=> to_status")
        .scan(before={"entered_at": nearest_non_null(col("landed_at"))})
    )
    status_cols = ["from_status", "to_status"]
    wait_times = eager_checkpoint(
        transitions.rows.select(
            "id", *status_cols, seconds_between("entered_at", "landed_at").alias("wait")
        )
    )
    transition_stats = wait_times.groupBy(*status_cols).agg(
        count("*").alias("transitions"),
        count_distinct("id").alias("id_count"),
        F.max("wait").alias("max_wait"),
    )
    return transition_stats.join(
        exact_median(wait_times, status_cols, "wait"), status_cols, "left"
    ).select(
        *status_cols,
        "transitions",
        "id_count",
        col("median").alias("median_wait"),
        "max_wait",
    )
