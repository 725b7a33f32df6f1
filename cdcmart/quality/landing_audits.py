"""Landing audits: freshness, late arrivals, version ordering, column profiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    max_by,
    nullifzero,
    sequence,
    struct,
    zeroifnull,
)

from cdcmart.functions.money import as_double, total
from cdcmart.functions.sketches import distinct_estimate
from cdcmart.functions.times import day_of, parse_time, seconds_between
from cdcmart.operators.latest import union_with_labels
from cdcmart.operators.ordered import running_max, scan
from cdcmart.schema import TRANSACTIONS, SourceTable
from cdcmart.warehouse.staging import created_at_sort_key, staging_rank

# Rows per file produced by the flat-file writer, unless it is stopped early.
FULL_FILE_ROWS = 50


def compute_freshness(
    landed: Mapping[SourceTable, DataFrame], full_file_rows: int = FULL_FILE_ROWS
) -> DataFrame:
    """Compute row and file counts and the longest write gap per table and day, including empty days."""
    daily_keys = ["source_table", "landing_date"]
    landed_rows = union_with_labels(
        "source_table",
        {
            t.name: df.select("change_pos", "file_name", "landed_at")
            for t, df in landed.items()
        },
    )
    writes = landed_rows.groupBy("source_table", "file_name", "landed_at").agg(
        count_distinct("change_pos").alias("rows"), count("*").alias("copies")
    )
    writes = scan(
        writes,
        ["source_table"],
        ["landed_at", "file_name"],
        before={"previous": running_max(col("landed_at"))},
    )
    gap_seconds = nullifzero(seconds_between("previous", "landed_at"))
    daily_stats = (
        writes.groupBy(
            "source_table", day_of("landed_at").alias("landing_date"), "file_name"
        )
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("copies").alias("copies"),
            F.max("landed_at").alias("landed_at"),
            F.max(gap_seconds).alias("wait"),
        )
        .groupBy(*daily_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("copies") - col("rows")).alias("repeated_rows"),
            count("*").alias("files"),
            count_if(col("rows") < full_file_rows).alias("short_files"),
            F.max("landed_at").alias("last_landed"),
            F.max("wait").alias("longest_wait"),
        )
    )
    date_spine = (
        writes.agg(
            sequence(day_of(F.min("landed_at")), day_of(F.max("landed_at"))).alias(
                "days"
            )
        )
        .select(explode("days").alias("landing_date"))
        .withColumn("source_table", explode(lit([table.name for table in landed])))
    )
    return date_spine.join(daily_stats, daily_keys, "left").select(
        *daily_keys,
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "repeated_rows", "files", "short_files")
        ),
        F.max("last_landed")
        .over(Window.partitionBy("source_table").orderBy("landing_date"))
        .alias("last_landed"),
        "longest_wait",
    )


def compute_lateness(landed_transactions: DataFrame) -> DataFrame:
    """Group staged transactions by calendar days from event time to first landing, floored at 0.

    `share_landed` is the cumulative share of transactions with a valid timestamp. The unpartitioned
    window has one row per `days_late` value, so its size is bounded by the date range.
    """
    staged_version = max_by(struct("created_at", "amount"), staging_rank(TRANSACTIONS))
    delay_days = datediff(
        day_of("first_landed"), day_of(parse_time("staged.created_at"))
    )
    cumulative_window = Window.orderBy("days_late")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("transactions").over(cumulative_window) / F.sum(
        "transactions"
    ).over(full_window)
    return (
        landed_transactions.where(col("id").isNotNull())
        .groupBy("id")
        .agg(staged_version.alias("staged"), F.min("landed_at").alias("first_landed"))
        .where(delay_days.isNotNull())
        .groupBy(greatest(delay_days, lit(0)).alias("days_late"))
        .agg(
            count("*").alias("transactions"),
            total("staged.amount").alias("total_amount"),
        )
        .select(
            "days_late",
            "transactions",
            as_double("total_amount"),
            cumulative_share.alias("share_landed"),
        )
    )


def order_audit(landed: DataFrame, table: SourceTable) -> DataFrame:
    """Return ids for which ordering by `created_at` is ambiguous or selects an outdated version."""
    version_groups = (
        landed.where(col("id").isNotNull())
        .groupBy(*table.columns)
        .agg(F.max("change_pos").alias("change_pos"))
        .groupBy(col("id").alias("row_id"), created_at_sort_key(table).alias("created"))
        .agg(count("*").alias("contents"), F.max("change_pos").alias("change_pos"))
    )
    staged_version = F.max(
        struct(col("created").isNull(), "created", "change_pos", "contents")
    )
    # Comparing positions is sufficient: a later row with identical content would win the tie-break.
    return (
        version_groups.groupBy("row_id")
        .agg(staged_version.alias("staged"), F.max("change_pos").alias("last_pos"))
        .selectExpr(
            "row_id",
            "staged.contents AS tied_contents",
            "staged.change_pos != last_pos AS outdated",
            "staged.change_pos AS staged_pos",
            "last_pos",
        )
        .where("tied_contents > 1 OR outdated")
    )


def column_profile(landed: DataFrame, table: SourceTable) -> DataFrame:
    """Profile each image column in one pass: nulls, empty strings, max length and approximate cardinality."""
    profiles = []
    for field in table.fields:
        is_string = field.kind.image_type == "string"
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(field.name).isNull()).alias("null_count"),
                (count_if(col(field.name) == "") if is_string else lit(None)).alias(
                    "empty_count"
                ),
                (F.max(length(field.name)) if is_string else lit(None)).alias(
                    "max_length"
                ),
                distinct_estimate(field.name).alias("distinct_values"),
            )
        )
    return landed.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def find_heavy_hitter_accounts(
    landed: DataFrame, column: str, min_share: float = 0.0015
) -> DataFrame:
    """Return accounts estimated to make up at least `min_share` of a column's non-null values.

    The frequent-items sketch is sized to keep the estimation error below a quarter of `min_share`.
    """
    top_k = int(1 / min_share) + 1
    max_items_tracked = int(16 / min_share)
    top_items = expr(f"approx_top_k({column}, {top_k}, {max_items_tracked})")
    return (
        landed.where(col(column).isNotNull())
        .agg(top_items.alias("top"), count("*").alias("role_rows"))
        .select(inline("top").alias("account_id", "estimated_rows"), "role_rows")
        .where(col("estimated_rows") >= min_share * col("role_rows"))
    )
