"""Customer and account activity reports.

Transactions are always pre-aggregated per account before the join to accounts. This limits skew,
since a high-volume account contributes only a few rows to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    grouping_id,
    least,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from cdcmart.functions.money import as_double, zero_if_null, total
from cdcmart.functions.times import day_of, month_of, week_of
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import union_by_name
from cdcmart.reports.ledger import filter_settled
from cdcmart.schema import COMPLETED, DEPOSIT, TRANSFER, WITHDRAWAL
from cdcmart.storage.scratch import eager_checkpoint
from cdcmart.warehouse.facts import with_owner

_TURNOVER_TXN_TYPES = {"deposited": DEPOSIT, "withdrawn": WITHDRAWAL, "sent": TRANSFER}


def daily_summary(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute counts and sums by day, account type and transaction type, with subtotals.

    `level` is the number of these three columns that a row is grouped by.
    """
    is_completed = col("status") == COMPLETED
    per_account = transactions.groupBy(
        day_of("transaction_time").alias("txn_date"), "account_id", "txn_type"
    ).agg(
        count("*").alias("txn_count"),
        count_if(is_completed).alias("completed_count"),
        total("amount", is_completed).alias("completed_amount"),
    )
    group_keys = ["txn_date", "account_type", "txn_type"]
    # Spark's rollup returns no rows for empty input, so add a zero row to always get a grand total.
    zero_row = transactions.sparkSession.sql(
        "SELECT 0 AS txn_count, 0 AS completed_count"
    )
    return (
        union_by_name(
            [
                per_account.join(
                    accounts.select("account_id", "account_type"), "account_id", "left"
                ),
                zero_row,
            ]
        )
        .rollup(*group_keys)
        .agg(
            (len(group_keys) - bit_count(grouping_id())).alias("level"),
            *(
                F.sum(name).alias(name)
                for name in ("txn_count", "completed_count", "completed_amount")
            ),
            count_distinct("account_id").alias("account_count"),
        )
        .where("txn_count > 0 OR level = 0")
        .select(
            "level",
            *group_keys,
            "txn_count",
            "completed_count",
            as_double("completed_amount"),
            "account_count",
        )
    )


def overview(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one wide row per customer summarizing their accounts, balances and completed transactions."""
    per_account = (
        transactions.where(col("status") == COMPLETED)
        .groupBy("account_id")
        .agg(
            count("*").alias("txn_count"),
            *(
                total("amount", col("txn_type") == txn_type).alias(name)
                for name, txn_type in _TURNOVER_TXN_TYPES.items()
            ),
            F.max("transaction_time").alias("last_activity"),
        )
    )
    activity_sort_key = when(
        col("txn_count") > 0, struct(-col("txn_count"), "account_id")
    )
    per_customer = (
        accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            total("balance").alias("total_balance"),
            *(F.sum(name).alias(name) for name in ("txn_count", *_TURNOVER_TXN_TYPES)),
            F.max("last_activity").alias("last_activity"),
            min_by("account_id", activity_sort_key).alias("main_account"),
        )
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "email",
        zero_if_null("account_count").alias("account_count"),
        as_double("total_balance"),
        zero_if_null("txn_count").alias("txn_count"),
        *map(as_double, _TURNOVER_TXN_TYPES),
        "last_activity",
        "main_account",
    )


def top_customers(
    transactions: DataFrame, accounts: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top customers by amount per month and transaction type, with their `share` of the total."""
    group_keys = ["month_start", "txn_type"]
    per_account = (
        filter_settled(transactions)
        .groupBy(
            month_of("transaction_time").alias("month_start"), "txn_type", "account_id"
        )
        .agg(count("*").alias("txn_count"), total("amount").alias("total_amount"))
    )
    per_customer = (
        per_account.join(accounts, "account_id")
        .where("month_start IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(*group_keys, "customer_id")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    per_customer = eager_checkpoint(per_customer)
    group_totals = per_customer.groupBy(*group_keys).agg(
        F.sum("total_amount").cast("double").alias("all_amounts")
    )
    # Spark applies the top-N limit within each input partition before shuffling for the window.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("total_amount"), "customer_id")
    )
    return (
        per_customer.select(
            *group_keys,
            rank.alias("place"),
            "customer_id",
            "txn_count",
            as_double("total_amount"),
        )
        .where(col("place") <= places)
        .join(group_totals, group_keys)
        .withColumn("share", try_divide("total_amount", "all_amounts"))
        .drop("all_amounts")
    )


def cohort_activity(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count weekly active customers per signup-month cohort, and those also active the previous week."""
    cohorts = customers.select(
        "customer_id", month_of("created_at").alias("cohort_month")
    ).dropna()
    account_weeks = (
        transactions.where(col("status") == COMPLETED)
        .select("account_id", week_of("transaction_time").alias("week_start"))
        .distinct()
    )
    week_start = col("week_start")
    # The set of weeks collected per customer is bounded by the date range, regardless of account count.
    weekly_activity = (
        account_weeks.join(accounts, "account_id")
        .groupBy("customer_id")
        .agg(collect_set(week_start).alias("weeks"))
        .join(cohorts, "customer_id")
        .withColumn("week_start", explode("weeks"))
        .groupBy("cohort_month", "week_start")
        .agg(
            count("*").alias("active_customers"),
            count_if(array_contains("weeks", date_sub(week_start, 7))).alias(
                "returning_customers"
            ),
        )
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return weekly_activity.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "week_start",
        "cohort_size",
        "active_customers",
        "returning_customers",
        "active_customers / cohort_size AS active_share",
    )


def transfer_flows(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the gross and net amounts transferred between each pair of distinct customers."""
    per_account_pair = (
        filter_settled(transactions)
        .where(
            (col("txn_type") == TRANSFER)
            & (col("account_id") != col("related_account_id"))
        )
        .groupBy("account_id", "related_account_id")
        .agg(count("*").alias("transfers"), total("amount").alias("amount"))
    )
    receivers = accounts.selectExpr(
        "account_id AS related_account_id", "customer_id AS receiver"
    )
    sender = col("customer_id")
    receiver = col("receiver")
    return (
        lookup_join(
            with_owner(per_account_pair, accounts), receivers, "related_account_id"
        )
        .where(sender != receiver)
        .groupBy(
            least(sender, receiver).alias("customer_a"),
            greatest(sender, receiver).alias("customer_b"),
        )
        .agg(
            F.sum("transfers").alias("transfers"),
            total("amount", sender < receiver).alias("a_to_b"),
            total("amount", sender > receiver).alias("b_to_a"),
        )
        .withColumn("net_amount", col("a_to_b") - col("b_to_a"))
        .select(
            "customer_a",
            "customer_b",
            "transfers",
            *map(as_double, ["a_to_b", "b_to_a", "net_amount"]),
        )
    )
