"""Staging layer: deduplicate CDC row images to one per id.

The image with the greatest `created_at` is kept, with nulls ranking highest. The column is compared as
a timestamp for customers, and as a string for accounts and transactions. Updates rarely change it, so
most versions tie, and ties go to the latest arrival.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, struct

from cdcmart.functions.money import warn_on_oversized_amounts
from cdcmart.functions.times import at, next_midnight, parse_time, parse_time_sql
from cdcmart.operators.latest import first_per_key
from cdcmart.schema import ACCOUNTS, ARRIVAL_ORDER, CUSTOMERS, TRANSACTIONS, SourceTable
from cdcmart.sources.datasets import read_landed

_VIEW_COLUMNS = {
    CUSTOMERS: ("customer_id", "first_name", "last_name", "email", "created_at"),
    ACCOUNTS: (
        "account_id",
        "customer_id",
        "account_type",
        "balance",
        "currency",
        "created_at",
    ),
    TRANSACTIONS: (
        "transaction_id",
        "account_id",
        "amount",
        "transaction_type",
        "related_account_id",
        "status",
        "transaction_time",
    ),
}


def created_at_sort_key(table: SourceTable) -> Column:
    """Return the `created_at` sort key: a timestamp for customers, the raw string otherwise."""
    return parse_time("created_at") if table is CUSTOMERS else col("created_at")


def staging_rank(
    table: SourceTable, columns: Collection[str] = ("change_pos",)
) -> Column:
    """Return a sort key that is greatest for the image staging keeps for an id, given the available `columns`."""
    sort_key = created_at_sort_key(table)
    arrival_columns = [column for column in ARRIVAL_ORDER if column in columns]
    return struct(
        sort_key.isNull().alias("undated"), sort_key.alias("created"), *arrival_columns
    )


def get_latest_images(
    images: DataFrame, table: SourceTable, *extra_keys: str
) -> DataFrame:
    """Return the latest image per id and any `extra_keys`. Null ids are grouped together."""
    arrival_order = [
        desc(column) for column in ARRIVAL_ORDER if column in images.columns
    ]
    return first_per_key(
        images,
        ["id", *extra_keys],
        [desc_nulls_first(created_at_sort_key(table)), *arrival_order],
    )


def normalize_images(images: DataFrame, table: SourceTable) -> DataFrame:
    """Rename `id` to the table's key and parse `created_at`, which becomes `transaction_time` for transactions."""
    df = images.withColumn("created_at", parse_time("created_at")).withColumnRenamed(
        "id", table.key
    )
    return (
        df.withColumnRenamed("created_at", "transaction_time")
        if table is TRANSACTIONS
        else df
    )


def get_current_rows(images: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest row for each non-null id, with numeric ids, as input for checks and reports."""
    latest = get_latest_images(images.where(col("id").isNotNull()), table)
    return normalize_images(latest.select(*table.columns), table)


def read_current(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read a table's landed rows from `data_dir` and deduplicate them with `get_current_rows`."""
    return get_current_rows(read_landed(spark, data_dir, table), table)


def read_current_for_aggregation(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    """Read rows like `read_current`, warning about monetary amounts that are too large to sum."""
    return get_current_rows(
        warn_on_oversized_amounts(read_landed(spark, data_dir, table), table.money),
        table,
    )


def build_staging_view(
    images: DataFrame, table: SourceTable, run_time: datetime
) -> DataFrame:
    """Build the staging view: one row per id (including null), with string ids and `run_time` as load timestamp."""
    if table is not TRANSACTIONS:
        # History tables join on the string id, so casting first lets the join reuse the deduplication shuffle.
        images = images.withColumn("id", col("id").cast("string"))
    return select_staging_columns(get_latest_images(images, table), table, run_time)


def select_staging_columns(
    images: DataFrame, table: SourceTable, run_time: datetime
) -> DataFrame:
    """Project row images onto the staging view's schema."""
    df = normalize_images(images, table).withColumnRenamed(
        "txn_type", "transaction_type"
    )
    return with_string_ids(
        df.select(*_VIEW_COLUMNS[table], at(run_time).alias("load_timestamp"))
    )


def build_staging_sql(
    relation: str, table: SourceTable, run_time: datetime | None = None
) -> str:
    """Return view SQL equivalent to `build_staging_view` on `relation`. `run_time` defaults to the current UTC time."""
    created_at_sql = parse_time_sql("created_at")
    source_exprs = {
        table.key: "id",
        "created_at": created_at_sql,
        "transaction_time": created_at_sql,
        "transaction_type": "txn_type",
    }
    select_exprs = {name: source_exprs.get(name, name) for name in _VIEW_COLUMNS[table]}
    select_exprs |= {
        name: f"CAST({expr} AS STRING)"
        for name, expr in select_exprs.items()
        if name.endswith("_id")
    }
    now_sql = "convert_timezone('UTC', localtimestamp())"
    select_exprs["load_timestamp"] = (
        f"TIMESTAMP_NTZ '{run_time}'" if run_time else now_sql
    )
    order_by = [
        f"{created_at_sql if table is CUSTOMERS else 'created_at'} DESC NULLS FIRST"
    ]
    order_by += [f"{column} DESC" for column in ARRIVAL_ORDER]
    return f"""
        SELECT {", ".join(f"{expr} AS {name}" for name, expr in select_exprs.items())}
        FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {", ".join(order_by)}) AS place FROM {relation})
        WHERE place = 1"""


def with_string_ids(df: DataFrame) -> DataFrame:
    """Cast id columns to strings, the type used in the staging views, histories, facts and marts."""
    return _cast_ids(df, "string")


def with_numeric_ids(df: DataFrame) -> DataFrame:
    return _cast_ids(df, "bigint")


def _cast_ids(df: DataFrame, data_type: str) -> DataFrame:
    return df.withColumns(
        {name: col(name).cast(data_type) for name in df.columns if name.endswith("_id")}
    )


def filter_created_since(transactions: DataFrame, since: datetime) -> DataFrame:
    """Prefilter transaction images, dropping those that cannot produce a staged timestamp after `since`.

    As a string, any later timestamp sorts at or above `since`, as does every image that outranks it.
    Staging the filtered images therefore gives the same recent rows without shuffling the full history.
    The predicate is pushed down to the scan: on `created_at` for flat rows, on `created_day` for raw rows.
    """
    lower_bounds = {
        "created_day": since.date().isoformat(),
        "created_at": since.isoformat(timespec="seconds"),
    }
    for name, lower_bound in lower_bounds.items():
        if name in transactions.columns:
            transactions = transactions.where(
                col(name).isNull() | (col(name) >= lower_bound)
            )
    return transactions


def build_daily_states(landed: DataFrame, table: SourceTable) -> DataFrame:
    """Compute the staged state as of every midnight without rerunning staging for each day.

    Returns one row per non-null id and midnight (`valid_from`) at which its staged image changed.
    Images are first deduplicated by day, so the window has at most one row per id per day.
    """
    dated_images = landed.where(col("id").isNotNull()).withColumn(
        "valid_from", next_midnight("landed_at")
    )
    cumulative_window = (
        Window.partitionBy("id")
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = staging_rank(table, landed.columns)
    staged_images = (
        get_latest_images(dated_images, table, "valid_from")
        .withColumn("_leads", rank == F.max(rank).over(cumulative_window))
        .where("_leads")
    )
    return normalize_images(staged_images.select(*table.columns, "valid_from"), table)
