"""Tests comparing each warehouse report with its reference SQL, run on the raw rows."""

from __future__ import annotations

from cdcmart.crosscheck import get_expected_sql, expand_shared_sql
from cdcmart.registry import discover_queries
from cdcmart.reports.queries import run_warehouse_reports
from cdcmart.schema import TABLES
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows

CONTROL_COLUMNS = {
    "account_ledger": "signed_amount",
    "daily_balance_totals": "total_balance",
    "monthly_account_statement": "closing_balance",
    "daily_transaction_summary": "completed_amount",
    "customer_overview": "total_balance",
    "top_customers_by_month": "total_amount",
    "customer_transfer_flows": "a_to_b",
    "dormant_accounts": "idle_days",
    "signup_cohort_activity": "active_customers",
}


def test_control_totals_match_reference_sql_on_history_and_feed(spark, odd_bank):
    conn, expected = connect_duckdb(odd_bank), []
    conn.sql(
        expand_shared_sql(
            "CREATE TABLE raw AS WITH $landed, $feed, $raw_rows FROM raw_rows"
        )
    )
    for table in TABLES:
        conn.sql(f"""CREATE OR REPLACE VIEW landed_{table.name} AS
                SELECT row_number() OVER (ORDER BY feed_no NULLS FIRST, change_pos) AS change_pos,
                       {", ".join(table.columns)}, file_name, coalesce(landed_at, broker_time) AS landed_at
                FROM raw WHERE source_table = '{table.name}'""")
    for name, column in CONTROL_COLUMNS.items():
        reference_sql = get_expected_sql(discover_queries()[name])
        if name == "dormant_accounts":
            reference_sql = reference_sql.replace("2026-03-01", "2026-03-08").replace(
                "2026-01-30", "2026-02-06"
            )
        total_expr = f"coalesce(sum({column}::VARCHAR::DECIMAL(38, 2)), 0)::DOUBLE"
        expected += conn.sql(
            f"SELECT '{name}', count(*), {total_expr} FROM ({reference_sql})"
        ).fetchall()
    assert_same_rows(
        collect_sorted_rows(run_warehouse_reports(spark, odd_bank)), expected
    )
