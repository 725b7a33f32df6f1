"""Scheduled reports, rebuilt daily from the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from cdcmart.functions.money import warn_on_oversized_amounts, total
from cdcmart.operators.latest import union_by_name
from cdcmart.parallel import run_in_parallel
from cdcmart.reports import activity, balances, ledger
from cdcmart.risk.payments import dormant
from cdcmart.schema import ACCOUNTS, TABLES
from cdcmart.storage.scratch import held
from cdcmart.storage.table import Table
from cdcmart.warehouse.catalog import Warehouse
from cdcmart.warehouse.staging import get_current_rows


def rebuild_reports(warehouse: Warehouse, report_day: datetime) -> DataFrame:
    """Overwrite the tables under `<root>/reports` from a single snapshot of the raw layer.

    Returns the row count and control total of each report.
    """
    spark, warehouse = warehouse.spark, warehouse.pinned()
    versions = {
        table: warn_on_oversized_amounts(warehouse.versions(table), table.money)
        for table in TABLES
    }
    account_history = versions[ACCOUNTS].withColumn(
        "landed_at", coalesce("landed_at", "broker_time")
    )

    def rebuild_report(
        name: str, build_fn: Callable[[], DataFrame], control_col: str
    ) -> DataFrame:
        report = (
            Table(spark, f"{warehouse.root}/reports/{name}").replace(build_fn()).read()
        )
        metrics = [
            count("*").alias("row_count"),
            total(control_col).cast("double").alias("control_total"),
        ]
        return report.agg(lit(name).alias("report_name"), *metrics)

    with ExitStack() as stack:
        customers, accounts, transactions = (
            stack.enter_context(held(get_current_rows(versions[t], t))) for t in TABLES
        )
        report_specs = {
            "account_ledger": (
                partial(ledger.running_ledger, transactions),
                "signed_amount",
            ),
            "daily_balance_totals": (
                partial(balances.daily_totals, account_history),
                "total_balance",
            ),
            "monthly_account_statement": (
                partial(balances.monthly_statements, account_history, transactions),
                "closing_balance",
            ),
            "daily_transaction_summary": (
                partial(activity.daily_summary, transactions, accounts),
                "completed_amount",
            ),
            "customer_overview": (
                partial(activity.overview, customers, accounts, transactions),
                "total_balance",
            ),
            "top_customers_by_month": (
                partial(activity.top_customers, transactions, accounts),
                "total_amount",
            ),
            "customer_transfer_flows": (
                partial(activity.transfer_flows, transactions, accounts),
                "a_to_b",
            ),
            "dormant_accounts": (
                partial(dormant, accounts, transactions, report_day),
                "idle_days",
            ),
            "signup_cohort_activity": (
                partial(activity.cohort_activity, customers, accounts, transactions),
                "active_customers",
            ),
        }
        return union_by_name(
            run_in_parallel(
                spark,
                [
                    partial(rebuild_report, name, *spec)
                    for name, spec in report_specs.items()
                ],
            )
        )
