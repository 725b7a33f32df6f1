"""Balance reports. Account balances are stored as date ranges to avoid a row per account per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from cdcmart.functions.money import as_double, zero_if_null, to_cents, total
from cdcmart.functions.times import day_of, month_of
from cdcmart.reports.ledger import build_ledger_entries
from cdcmart.schema import ACCOUNTS
from cdcmart.warehouse.staging import build_daily_states


def _build_balance_periods(landed: DataFrame) -> DataFrame:
    """Return end-of-day account states, valid from `first_day` (inclusive) to `next_day` (exclusive)."""
    daily_states = build_daily_states(landed, ACCOUNTS)
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("account_id").orderBy("valid_from")
    )
    return daily_states.withColumns(
        {
            "first_day": date_sub(day_of("valid_from"), 1),
            "next_day": date_sub(day_of(next_valid_from), 1),
            "cents": zero_if_null(to_cents("balance")),
        }
    )


def _last_day(next_day: Column, landed: DataFrame) -> Column:
    """Return the day before `next_day`, or the latest landing date if `next_day` is null."""
    max_landed_date = landed.agg(day_of(F.max("landed_at"))).first()[0]
    return coalesce(date_sub(next_day, 1), lit(max_landed_date).cast("date"))


def daily_totals(landed: DataFrame) -> DataFrame:
    """Compute end-of-day account counts, funded account counts and total balances by type and currency.

    Each account state emits a positive delta on its first day and a negative delta when the next
    state begins. The deltas are aggregated by group and day, and their running sums give the totals.
    """
    group_cols = ["account_type", "currency"]
    sign = col("sign")
    measures = {
        "account_count": sign,
        "funded_accounts": when(col("balance") > 0, sign).otherwise(0),
        "total_balance": sign * col("cents"),
    }
    daily_deltas = (
        _build_balance_periods(landed)
        .select("*", expr("stack(2, first_day, 1, next_day, -1) AS (day, sign)"))
        .where(col("day").isNotNull())
        .groupBy(*group_cols, "day")
        .agg(*(F.sum(delta).alias(name) for name, delta in measures.items()))
    )
    day_window = Window.partitionBy(*group_cols).orderBy("day")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(day_window) for name in measures}
        )
        .withColumn("last_day", _last_day(lead("day").over(day_window), landed))
        .where("account_count > 0")
        .select(
            explode(sequence("day", "last_day")).alias("balance_date"),
            *group_cols,
            "account_count",
            "funded_accounts",
            as_double("total_balance"),
        )
    )


def monthly_statements(
    landed_accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the closing balance, average daily balance, credits and debits per account and month."""
    key_cols = ["account_id", "month_start"]
    overlap_days = (
        datediff(
            least("last_day", last_day("month_start")),
            greatest("first_day", "month_start"),
        )
        + 1
    )
    monthly_balances = (
        _build_balance_periods(landed_accounts)
        .withColumn("last_day", _last_day(col("next_day"), landed_accounts))
        .withColumn(
            "month_start",
            explode(
                sequence(month_of("first_day"), "last_day", expr("INTERVAL 1 MONTH"))
            ),
        )
        .groupBy(*key_cols)
        .agg(
            F.sum(overlap_days).cast("int").alias("day_count"),
            max_by("cents", "first_day").alias("closing_balance"),
            (
                F.sum(col("cents") * overlap_days).cast("double") / F.sum(overlap_days)
            ).alias("average_balance"),
        )
    )
    is_credit = col("is_credit")
    monthly_cash_flows = (
        build_ledger_entries(transactions)
        .groupBy("account_id", month_of("transaction_time").alias("month_start"))
        .agg(
            total("amount", is_credit).alias("money_in"),
            total("amount", ~is_credit).alias("money_out"),
        )
    )
    return monthly_balances.join(monthly_cash_flows, key_cols, "left").select(
        *key_cols,
        "day_count",
        as_double("closing_balance"),
        "average_balance",
        as_double("money_in"),
        as_double("money_out"),
    )
