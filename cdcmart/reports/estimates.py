"""Approximate reports built from sketches with a fixed size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from cdcmart.functions.sketches import (
    distinct_sketch,
    merged_distinct_estimate,
    quantile_columns,
    quantiles,
)
from cdcmart.functions.times import day_of, month_of, parse_time, week_of


def build_daily_account_sketches(landed_transactions: DataFrame) -> DataFrame:
    """Compute the landed row count and a distinct-count sketch of accounts for each transaction date."""
    return (
        landed_transactions.where(col("account_id").isNotNull())
        .groupBy(day_of(parse_time("created_at")).alias("day"))
        .agg(
            count("*").alias("row_count"),
            distinct_sketch("account_id").alias("accounts"),
        )
    )


def active_accounts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts by merging daily sketches."""
    grains = {"day": col("day"), "week": week_of("day"), "month": month_of("day")}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in grains.items()
    ]
    return (
        daily_sketches.where(col("day").isNotNull())
        .select("row_count", "accounts", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            merged_distinct_estimate("accounts").alias("active_accounts"),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate percentiles of amounts per week and transaction type."""
    percentiles = (50, 90, 99)
    return (
        transactions.where("amount IS NOT NULL AND transaction_time IS NOT NULL")
        .groupBy(week_of("transaction_time").alias("week_start"), "txn_type")
        .agg(
            count("*").alias("txn_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            quantiles("amount", percentiles),
        )
        .select(
            "week_start",
            "txn_type",
            "txn_count",
            "min_amount",
            "max_amount",
            *quantile_columns(percentiles),
        )
    )
