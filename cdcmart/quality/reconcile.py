"""Reconcile captured data against the source database, and balances against transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from cdcmart.functions.money import as_double, zero_if_null, to_cents, total
from cdcmart.functions.rules import all_matches, first_match
from cdcmart.functions.times import day_of, parse_time
from cdcmart.operators.latest import union_with_labels
from cdcmart.schema import SourceTable
from cdcmart.warehouse.staging import get_latest_images


def _align_schemas(
    landed: DataFrame, extract: DataFrame, table: SourceTable
) -> dict[str, DataFrame]:
    """Return the `source` and `staged` DataFrames with matching columns and types."""
    staged = get_latest_images(landed.where(col("id").isNotNull()), table)
    source = (
        extract.withColumn(table.money, col(table.money).cast("double"))
        if table.money
        else extract
    )
    sides = {
        "source": source,
        "staged": staged.withColumn("created_at", parse_time("created_at")),
    }
    return {side: df.select(*table.columns) for side, df in sides.items()}


def find_row_differences(
    landed: DataFrame, extract: DataFrame, table: SourceTable
) -> DataFrame:
    """Return ids that are `missing`, `extra` or `different` in staging, with any mismatched columns."""
    source, staged = (
        df.select("id", struct(*table.value_columns).alias(side))
        for side, df in _align_schemas(landed, extract, table).items()
    )
    staged_row = col("staged")
    source_row = col("source")
    mismatch_type = first_match(
        {
            "missing": staged_row.isNull(),
            "extra": source_row.isNull(),
            "different": staged_row != source_row,
        }
    )
    differing_columns = all_matches(
        {
            name: ~staged_row[name].eqNullSafe(source_row[name])
            for name in table.value_columns
        }
    )
    return (
        staged.join(source, "id", "full")
        .where(~staged_row.eqNullSafe(source_row))
        .select(
            col("id").alias("row_id"),
            mismatch_type.alias("problem"),
            when(mismatch_type == "different", differing_columns).alias(
                "differing_columns"
            ),
        )
    )


def compare_range_checksums(
    landed: DataFrame, extract: DataFrame, table: SourceTable, range_bits: int
) -> DataFrame:
    """Count source and staged rows and compare their checksums for each range of `2 ** range_bits` ids.

    The extract is pre-aggregated by range before the shuffle, and no row-level join is needed.
    """
    sides = _align_schemas(landed, extract, table)
    side = col("side")
    mask = 2**range_bits - 1
    # xxhash64 skips nulls, so include null indicators to capture which columns are null.
    row_hash = xxhash64(
        *table.columns, *(col(name).isNull() for name in table.value_columns)
    )
    return (
        union_with_labels("side", sides)
        .groupBy(
            col("id").bitwiseAND(~mask).alias("first_id"),
            col("id").bitwiseOR(mask).alias("last_id"),
        )
        .agg(
            *(count_if(side == name).alias(f"{name}_rows") for name in sides),
            (bit_xor(row_hash) == 0).alias("agrees"),
        )
    )


def compare_daily_totals(transactions: DataFrame, extract: DataFrame) -> DataFrame:
    """Compare source and staged row counts and exact sums per day and transaction type."""
    sides = {
        "source": extract.withColumnRenamed("created_at", "transaction_time"),
        "staged": transactions,
    }
    columns = [
        day_of("transaction_time").alias("txn_date"),
        "txn_type",
        to_cents("amount").alias("amount"),
    ]
    side = col("side")
    return (
        union_with_labels(
            "side", {name: df.select(*columns) for name, df in sides.items()}
        )
        .groupBy("txn_date", "txn_type")
        .agg(
            *(count_if(side == name).alias(f"{name}_rows") for name in sides),
            *(
                total("amount", side == name)
                .try_cast("decimal(28,2)")
                .alias(f"{name}_total")
                for name in sides
            ),
        )
        .withColumn(
            "difference", expr("try_cast(staged_total - source_total AS DECIMAL(28,2))")
        )
        .withColumn("agrees", expr("source_rows = staged_rows AND difference = 0"))
    )


def compute_balance_discrepancies(
    landed_accounts: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Compute the difference between each account's balance change and its net ledger movement."""
    balances = (
        landed_accounts.where("id IS NOT NULL AND balance IS NOT NULL")
        .groupBy(col("id").alias("account_id"))
        .agg(
            to_cents(min_by("balance", "change_pos")).alias("first_balance"),
            to_cents(max_by("balance", "change_pos")).alias("last_balance"),
        )
    )
    movements = ledger_entries.groupBy("account_id").agg(
        count("*").alias("entry_count"), F.sum("signed_amount").alias("net_movement")
    )
    return (
        balances.join(movements, "account_id", "left")
        .withColumn(
            "unexplained",
            col("last_balance") - col("first_balance") - zero_if_null("net_movement"),
        )
        .select(
            "account_id",
            as_double("first_balance"),
            as_double("last_balance"),
            zero_if_null("entry_count").alias("entry_count"),
            as_double("net_movement"),
            as_double("unexplained"),
            (col("unexplained") == 0).alias("balanced"),
        )
    )
