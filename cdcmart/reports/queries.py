"""Entry points for running reports against a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cdcmart.functions.money import warn_on_oversized_amounts
from cdcmart.operators.sampling import stratified_sample
from cdcmart.plans.flow import create_loaded_warehouse
from cdcmart.reports import activity, balances, estimates, ledger, standing, trails
from cdcmart.runs import WEEK_END
from cdcmart.schema import ACCOUNTS, CUSTOMERS, TABLES, TRANSACTIONS
from cdcmart.sources.datasets import read_landed
from cdcmart.storage.scratch import create_scratch_table
from cdcmart.warehouse.history import TRACKED_COLUMNS
from cdcmart.warehouse.staging import read_current, read_current_for_aggregation


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed transactions as signed ledger entries with a running total per account.

    Deposits are credits and withdrawals are debits. A transfer has two legs, which debit the sender
    and credit the receiver. Entries are numbered chronologically, and totals are exact to the cent.
    """
    return ledger.running_ledger(
        read_current_for_aggregation(spark, data_dir, TRANSACTIONS)
    )


def daily_balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day balance totals by account type and currency.

    Each account is included on every day since it first landed, using its last known state.
    `funded_accounts` counts accounts with a positive balance.
    """
    return balances.daily_totals(_read_account_versions(spark, data_dir))


def monthly_account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly account statements with credits, debits, closing balance and average daily balance.

    Balances come from the account's landed versions, forward-filled over days with no changes.
    Credits and debits come from the ledger entries of its completed transactions.
    """
    transactions = read_current_for_aggregation(spark, data_dir, TRANSACTIONS)
    return balances.monthly_statements(
        _read_account_versions(spark, data_dir), transactions
    )


def daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return transaction counts and sums by day, account type and transaction type.

    Subtotals are precomputed for dashboards because distinct account counts are not additive. `level`
    is the number of columns a row is grouped by, which distinguishes subtotals from null values.
    """
    summary = activity.daily_summary(*_read_transactions_and_accounts(spark, data_dir))
    return create_scratch_table(spark, "daily-summary").replace(summary).read()


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return a wide table with one row per customer.

    Intended for service desk lookups, it covers accounts and their total balance, completed
    transactions and their sums by type, the latest activity and the most active account.
    """
    overview = activity.overview(
        *(read_current_for_aggregation(spark, data_dir, table) for table in TABLES)
    )
    return create_scratch_table(spark, "customer-overview").replace(overview).read()


def top_customers_by_month(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers by total amount for each month and transaction type.

    Only completed transactions are included. Ties are broken by lowest id, and `share` is the
    customer's fraction of the total across all customers for that month and type.
    """
    return activity.top_customers(
        *_read_transactions_and_accounts(spark, data_dir), top_n
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of active customers in each monthly signup cohort.

    This measures retention over time. `returning_customers` counts active customers who also
    completed a transaction in the previous week.
    """
    return activity.cohort_activity(
        *(read_current(spark, data_dir, table) for table in TABLES)
    )


def customer_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net transfer amounts between each pair of customers.

    Only completed transfers between accounts with known, different owners are included. Each pair
    has one row, with the lower id as `customer_a`.
    """
    return activity.transfer_flows(*_read_transactions_and_accounts(spark, data_dir))


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail of changes to customer names and emails.

    Unlike the daily history, this covers every landed version. `is_revert` flags changes that restore
    an earlier value of the column.
    """
    changes = trails.find_field_changes(
        read_landed(spark, data_dir, CUSTOMERS), TRACKED_COLUMNS[CUSTOMERS]
    )
    return changes.withColumnRenamed("id", CUSTOMERS.key)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction status transitions and their durations, measured by landing time.

    Returns one row per status pair, with the exact median and maximum wait in seconds. A null
    `from_status` marks a transaction's first landed status.
    """
    return trails.summarize_status_transitions(
        read_landed(spark, data_dir, TRANSACTIONS)
    )


def transaction_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction with its pending, completed, failed and reversed timestamps.

    The fact table stores only one status per transaction. This report records when each status first
    landed, for measuring settlement time and finding transactions that never settled.
    """
    return trails.build_transaction_lifecycles(
        read_landed(spark, data_dir, TRANSACTIONS)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts from materialized daily sketches.

    Distinct counts are not additive, but sketches can be merged, so longer periods need no second
    scan. `row_count` is exact, and the estimation error is typically below 1%.
    """
    daily_sketches = estimates.build_daily_account_sketches(
        read_landed(spark, data_dir, TRANSACTIONS)
    )
    return estimates.active_accounts(
        create_scratch_table(spark, "account-sketches").replace(daily_sketches).read()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of transaction amounts per week and type.

    Used to set limits and alert thresholds. The count, minimum and maximum are exact, and the
    percentiles are estimated from a sketch.
    """
    return estimates.estimate_amount_quantiles(
        read_current(spark, data_dir, TRANSACTIONS)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, one_in: int = 100
) -> DataFrame:
    """Return a deterministic sample of transactions, stratified by type and status, with sampling weights.

    Each stratum is sampled at a rate of 1 / `one_in`, with its sample size rounded up so auditors also
    see rare combinations. The same `seed` selects the same rows regardless of ordering or partitioning.
    """
    columns = ["transaction_id", "txn_type", "status", "amount"]
    transactions = read_current(spark, data_dir, TRANSACTIONS).select(*columns)
    sample = stratified_sample(
        transactions, ["txn_type", "status"], "transaction_id", one_in, seed
    )
    return sample.select(
        *columns, "stratum_rows", (col("stratum_rows") / col("drawn")).alias("weight")
    )


def run_warehouse_reports(
    spark: SparkSession, data_dir: str, report_day: datetime = WEEK_END
) -> DataFrame:
    """Land and load all data, rebuild the nine daily reports, and return their row counts and control totals.

    All reports read the same warehouse snapshot, so they are mutually consistent. `control_total` is
    the sum of a report's main column, used to reconcile it with downstream copies.
    """
    return standing.rebuild_reports(
        create_loaded_warehouse(spark, data_dir)[0], report_day
    )


def _read_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return warn_on_oversized_amounts(
        read_landed(spark, data_dir, ACCOUNTS), ACCOUNTS.money
    )


def _read_transactions_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_current_for_aggregation(spark, data_dir, TRANSACTIONS), read_current(
        spark, data_dir, ACCOUNTS
    )
