"""Convert transactions to signed ledger entries per account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, when

from cdcmart.functions.money import as_double, to_cents
from cdcmart.operators.ordered import running_count, scan, running_sum
from cdcmart.schema import COMPLETED, DEPOSIT, TRANSACTION_TYPES, TRANSFER


def filter_settled(transactions: DataFrame) -> DataFrame:
    """Return completed transactions with a known type and a non-null amount."""
    return transactions.where(
        (col("status") == COMPLETED)
        & col("txn_type").isin(*TRANSACTION_TYPES)
        & col("amount").isNotNull()
    )


def build_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Expand settled transactions into entries: `leg` 1 for the account, 2 for a transfer's receiver.

    `amount` is rounded to cents. `signed_amount` equals `amount` if `is_credit` is true and is negated otherwise.
    """
    txn_type = col("txn_type")
    receiver_id = when(txn_type == TRANSFER, col("related_account_id"))
    is_credit = col("is_credit")
    amount = col("amount")
    return (
        filter_settled(transactions)
        .select(
            "transaction_id",
            "transaction_time",
            "txn_type",
            to_cents("amount").alias("amount"),
            stack(lit(2), lit(1), col("account_id"), lit(2), receiver_id).alias(
                "leg", "account_id"
            ),
        )
        .where(col("account_id").isNotNull())
        .withColumn("is_credit", (txn_type == DEPOSIT) | (col("leg") == 2))
        .withColumn("signed_amount", when(is_credit, amount).otherwise(-amount))
    )


def running_ledger(transactions: DataFrame) -> DataFrame:
    """Return ledger entries with a sequence number and running total per account, excluding null timestamps."""
    entry_cols = ["account_id", "transaction_id", "leg", "transaction_time"]
    entries = (
        build_ledger_entries(transactions)
        .select(*entry_cols, "signed_amount")
        .where(col("transaction_time").isNotNull())
    )
    preceding_aggs = {
        "earlier_entries": running_count(),
        "earlier_total": running_sum(col("signed_amount")),
    }
    return scan(
        entries,
        ["account_id"],
        ["transaction_time", "transaction_id", "leg"],
        before=preceding_aggs,
    ).select(
        *entry_cols,
        as_double("signed_amount"),
        (col("earlier_entries") + 1).alias("entry_no"),
        (col("earlier_total") + col("signed_amount"))
        .cast("double")
        .alias("running_total"),
    )
