"""Query tests on small inputs with hand-computed expected results. Invalid rows are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from cdcmart.registry import discover_queries
from cdcmart.schema import FEED_SCHEMA, TABLES, TOPIC_PREFIX
from tests.compare import collect_sorted_rows
from tests.odd_bank import write_dataset


def jan(day: int) -> datetime:
    return datetime(2026, 1, day)


def iso(day: int) -> str:
    return f"{jan(day).isoformat()}Z"


VALID_VALUES_BY_TABLE = {
    "customers": {"first_name": "A", "last_name": "B", "email": "a@example.org"},
    "accounts": {
        "customer_id": 1,
        "account_type": "SAVINGS",
        "balance": 1,
        "currency": "USD",
    },
    "transactions": {
        "account_id": 1,
        "txn_type": "DEPOSIT",
        "amount": 1,
        "status": "COMPLETED",
    },
}


def make_change_event(
    table: str,
    row_id: int,
    lsn: int,
    op: str = "u",
    day: int = 2,
    wrapped: bool = True,
    **values,
) -> dict:
    envelope = {
        "op": op,
        "before" if op == "d" else "after": {"id": row_id, **values},
        "source": {"lsn": lsn},
    }
    value = json.dumps({"payload": envelope} if wrapped else envelope).encode()
    return {
        "topic": f"{TOPIC_PREFIX}.{table}",
        "broker_time": datetime(2026, 3, day),
        "msg_value": value,
    }


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a query on the given rows, in order, using valid defaults for omitted fields."""

    def run_query(query_name: str, feed=(), **input_rows) -> DataFrame:
        for table in TABLES:
            landed_defaults = {
                **VALID_VALUES_BY_TABLE[table.name],
                "created_at": iso(1),
                "file_name": "f",
                "landed_at": jan(1),
            }
            landed_rows = [
                {"change_pos": change_pos, **landed_defaults, **row}
                for change_pos, row in enumerate(input_rows.get(table.name, ()))
            ]
            write_dataset(
                tmp_path, f"landed_{table.name}", table.landed_schema, landed_rows
            )
            extract_defaults = VALID_VALUES_BY_TABLE[table.name] | {
                "created_at": jan(1)
            }
            extract_rows = [
                extract_defaults | row
                for row in input_rows.get(f"source_{table.name}", ())
            ]
            write_dataset(
                tmp_path, f"source_{table.name}", table.extract_schema, extract_rows
            )
        messages = [
            {"msg_partition": 0, "msg_offset": offset, **message}
            for offset, message in enumerate(feed)
        ]
        write_dataset(tmp_path, "change_feed", FEED_SCHEMA, messages)
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_required_values_flags_nulls_allows_empty_strings_and_deduplicates(run):
    customers = [{"id": None, "email": None, "change_pos": 5}] * 2 + [
        {"id": 1, "last_name": "", "created_at": None}
    ]
    violations_df = run("check_required_values", customers=customers)
    assert collect_sorted_rows(
        violations_df, "change_pos", "column_name", "row_id"
    ) == [(5, "email", None), (5, "id", None)]


def test_unique_keys_flags_only_duplicate_staged_emails_and_ids_with_conflicting_created_at(
    run,
):
    customers = [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 3, "email": "A@example.org"}]
    accounts = [
        {"id": 7},
        {"id": 7, "created_at": iso(2)},
        {"id": 8},
        {"id": 8, "created_at": None},
    ]
    violations_df = run("check_unique_keys", customers=customers, accounts=accounts)
    assert collect_sorted_rows(violations_df) == [
        ("accounts", "id", "7", 2),
        ("customers", "email", "a@example.org", 2),
    ]


def test_money_range_boundary_values(run):
    accounts = [
        {"id": n, "balance": balance}
        for n, balance in enumerate([0, -0.0, 0.1, None, -0.103, 1e16])
    ]
    violations_df = run(
        "check_money_ranges", accounts=accounts, transactions=[{"id": 9, "amount": 0}]
    )
    expected = [
        (4, "negative_balance"),
        (4, "sub_cent"),
        (5, "too_large"),
        (9, "non_positive_amount"),
    ]
    assert collect_sorted_rows(violations_df, "row_id", "rule") == expected


def test_parent_is_late_only_if_landed_strictly_after_child(run):
    customers = [{"id": 1}, {"id": 2, "landed_at": jan(2)}]
    accounts = [
        {"id": 10 + n, "customer_id": customer_id}
        for n, customer_id in enumerate([1, 2, 3, None])
    ]
    violations_df = run("check_references", customers=customers, accounts=accounts)
    assert collect_sorted_rows(violations_df, "row_id", "problem", "parent_landed") == [
        (11, "late", jan(2)),
        (12, "missing", None),
    ]


def test_accepted_values_requires_exact_match_and_allows_nulls(run):
    cases = [
        (1, "savings", 1),
        (1, "savings", 3),
        (2, "", 2),
        (3, None, 2),
        (4, "CHECKING", 2),
    ]
    accounts = [
        {"id": n, "account_type": account_type, "landed_at": jan(day)}
        for n, account_type, day in cases
    ]
    violations_df = run("check_accepted_values", accounts=accounts).drop("column_name")
    assert collect_sorted_rows(violations_df) == [
        ("", 1, 1, jan(2), jan(2)),
        ("savings", 2, 1, jan(1), jan(3)),
    ]


def test_text_length_counts_code_points_and_whitespace(run):
    violations_df = run(
        "check_text_lengths",
        accounts=[{"id": 1, "currency": "😀😀😀"}, {"id": 2, "currency": "USD "}],
    )
    assert collect_sorted_rows(
        violations_df, "row_id", "text_length", "max_length"
    ) == [(2, 4, 3)]


def test_transfer_rule_flags_self_transfers_and_missing_or_unexpected_receivers(run):
    cases = [
        ("TRANSFER", 2),
        ("TRANSFER", None),
        ("TRANSFER", 1),
        ("transfer", 2),
        (None, 2),
        ("DEPOSIT", None),
    ]
    rows = [
        {"id": n, "txn_type": txn_type, "related_account_id": receiver_id}
        for n, (txn_type, receiver_id) in enumerate(cases)
    ]
    expected = [
        (1, "missing_receiver"),
        (2, "self_transfer"),
        (3, "unexpected_receiver"),
        (4, "unexpected_receiver"),
    ]
    assert (
        collect_sorted_rows(
            run("check_transfer_rule", transactions=rows), "transaction_id", "problem"
        )
        == expected
    )


def test_delete_cascades_unless_superseded_by_later_change(run):
    deleted_df = run(
        "cascade_deletes",
        feed=[
            make_change_event("customers", 1, 5, "d"),
            make_change_event("customers", 2, 7),
            make_change_event("customers", 2, 6, "d"),
        ],
        customers=[{"id": 1}, {"id": 2}],
        accounts=[{"id": 1}, {"id": 1}, {"id": 2, "customer_id": 2}],
        transactions=[{"id": 8}, {"id": 9, "account_id": 2, "related_account_id": 1}],
    )
    assert collect_sorted_rows(
        deleted_df, "source_table", "row_id", "cause", "versions_removed"
    ) == [
        ("accounts", 1, "customer", 2),
        ("customers", 1, "customer", 1),
        ("transactions", 8, "customer", 1),
    ]


def test_rejected_transaction_lists_all_violated_rules(run):
    rows = [
        {"id": 1, "status": None},
        {"id": 2, "amount": 0, "account_id": 5, "txn_type": "FEE"},
        {"id": None},
    ]
    validated_df = run(
        "validated_fact_load", accounts=[{"id": 1, "customer_id": 4}], transactions=rows
    )
    assert collect_sorted_rows(validated_df) == [
        (None, False, "required", "COMPLETED", 1.0, 4),
        (1, True, "", "COMPLETED", 1.0, 4),
        (2, False, "amount,reference,type", "COMPLETED", 0.0, None),
    ]


def test_ledger_posts_both_transfer_legs_in_time_order_and_rounds_to_cents(run):
    rows = [
        {
            "id": 1,
            "txn_type": "TRANSFER",
            "related_account_id": 2,
            "amount": 4,
            "created_at": iso(3),
        },
        {"id": 2, "amount": 10.005},
        {"id": 3, "txn_type": "WITHDRAWAL", "created_at": iso(2)},
        {"id": 4, "status": "PENDING"},
    ]
    columns = ["account_id", "entry_no", "transaction_id", "leg", "running_total"]
    expected = [
        (1, 1, 2, 1, 10.01),
        (1, 2, 3, 1, 9.01),
        (1, 3, 1, 1, 5.01),
        (2, 1, 1, 2, 4.0),
    ]
    assert (
        collect_sorted_rows(run("account_ledger", transactions=rows), *columns)
        == expected
    )


def test_report_logs_warning_for_oversized_amount(run, caplog):
    ledger_df = run(
        "account_ledger",
        transactions=[{"id": 1, "amount": 1e40}, {"id": 2, "amount": 3}],
    )
    assert collect_sorted_rows(
        ledger_df.where("transaction_id = 2"), "running_total"
    ) == [(3.0,)]
    assert "1 rows are set aside" in caplog.text


def test_daily_balances_are_forward_filled_and_follow_account_type_changes(run):
    accounts = [
        {"id": 1, "balance": 10},
        {"id": 2, "balance": 0},
        {"id": 1, "balance": 7, "account_type": "CHECKING", "landed_at": jan(3)},
    ]
    assert collect_sorted_rows(
        run("daily_balance_totals", accounts=accounts).drop("currency")
    ) == [
        (date(2026, 1, 1), "SAVINGS", 2, 1, 10.0),
        (date(2026, 1, 2), "SAVINGS", 2, 1, 10.0),
        (date(2026, 1, 3), "CHECKING", 1, 1, 7.0),
        (date(2026, 1, 3), "SAVINGS", 1, 0, 0.0),
    ]


def test_monthly_statement_averages_daily_balances_from_first_landing(run):
    balance_updates = [(10, jan(30)), (40, datetime(2026, 2, 3))]
    accounts = [
        {"id": 1, "balance": balance, "landed_at": landed_at}
        for balance, landed_at in balance_updates
    ]
    rows = [
        {"id": 1, "amount": 5},
        {"id": 2, "txn_type": "WITHDRAWAL", "created_at": "2026-02-01T00:00:00+09:00"},
    ]
    assert collect_sorted_rows(
        run("monthly_account_statement", accounts=accounts, transactions=rows)
    ) == [
        (1, date(2026, 1, 1), 2, 10.0, 10.0, 5.0, 0.0),
        (1, date(2026, 2, 1), 3, 40.0, 20.0, 0.0, 1.0),
    ]


def test_current_flag_is_inverted_for_customers_only(run):
    update = {"id": 1, "landed_at": datetime(2026, 2, 10)}
    input_rows = {
        "customers": [{"id": 1}, update | {"last_name": "C"}],
        "accounts": [{"id": 1}, update | {"balance": 2}],
    }
    customers = collect_sorted_rows(
        run("customer_mart", **input_rows), "last_name", "is_current", "is_open"
    )
    assert customers == [("B", True, False), ("C", False, True)]
    assert collect_sorted_rows(
        run("accounts_mart", **input_rows), "balance", "is_current"
    ) == [(1.0, False), (2.0, True)]


def test_staging_orders_customers_by_timestamp_and_accounts_lexicographically(run):
    # As strings, the whole-second timestamp sorts last because "Z" sorts after ".".
    rows = [
        {"id": 1, "created_at": "2026-01-01T00:00:00Z"},
        {"id": 1, "created_at": "2026-01-01T00:00:00.5Z"},
    ]
    latest_created_at = jan(1).replace(microsecond=500_000)
    assert collect_sorted_rows(
        run("stage_customers", customers=rows[::-1]), "created_at"
    ) == [(latest_created_at,)]
    assert collect_sorted_rows(run("stage_accounts", accounts=rows), "created_at") == [
        (jan(1),)
    ]


def test_staging_deduplicates_null_ids_and_treats_null_timestamp_as_latest(run):
    rows = [{"id": None, "balance": 1, "created_at": None}, {"id": None, "balance": 2}]
    assert collect_sorted_rows(
        run("stage_accounts", accounts=rows), "account_id", "balance"
    ) == [(None, 1.0)]


def test_point_in_time_restore_applies_changes_in_lsn_order(run):
    feed = [
        make_change_event("accounts", 1, 6, balance=6),
        make_change_event("accounts", 1, 5, balance=5),
        make_change_event("accounts", 2, 7, "d"),
        make_change_event("accounts", 3, 8, "d", day=5),
    ]
    restored_df = run(
        "restore_accounts_as_of",
        feed=feed,
        source_accounts=[{"id": n} for n in (1, 2, 3)],
    )
    assert collect_sorted_rows(restored_df, "account_id", "balance", "last_lsn") == [
        (1, 6.0, 6),
        (3, 1.0, None),
    ]


def test_landing_losses_reports_cause_of_each_stale_row(run):
    feed = [make_change_event("accounts", n, 5) for n in (1, 2, 3, 4)]
    feed += [
        make_change_event("accounts", 1, 6, "d"),
        make_change_event("accounts", 2, 6, wrapped=False),
        make_change_event("accounts", 3, 4),
    ]
    losses_df = run("feed_landing_losses", feed=feed).drop("source_table")
    assert collect_sorted_rows(losses_df) == [
        (1, "delete", 6, 5),
        (2, "bare_envelope", 6, 5),
        (3, "overtaken", 5, 4),
    ]


def test_lateness_uses_first_landing_and_is_never_negative(run):
    rows = [{"id": 1}, {"id": 1, "landed_at": jan(9)}, {"id": 2, "created_at": iso(5)}]
    rows += [{"id": 3}, {"id": 4, "landed_at": jan(4)}]
    assert collect_sorted_rows(run("late_arrival_profile", transactions=rows)) == [
        (0, 3, 3.0, 0.75),
        (3, 1, 1.0, 1.0),
    ]


def test_range_checksum_matches_only_if_all_rows_match(run):
    source_rows = [{"id": 63}, {"id": 64, "balance": Decimal("1.01")}, {"id": 128}]
    ranges_df = run(
        "reconcile_by_checksum",
        accounts=[{"id": 63}, {"id": 64}],
        source_accounts=source_rows,
    )
    expected = [(0, 63, 1, 1, True), (64, 127, 1, 1, False), (128, 191, 1, 0, False)]
    assert collect_sorted_rows(ranges_df.drop("source_table")) == expected


def test_lifecycle_records_first_timestamp_of_each_status(run):
    status_updates = [
        ("PENDING", 1),
        ("PENDING", 2),
        ("COMPLETED", 3),
        ("REVERSED", 5),
        (None, 6),
    ]
    rows = [
        {"id": 1, "status": status, "landed_at": jan(day)}
        for status, day in status_updates
    ]
    expected = [(1, jan(1), jan(1), jan(3), None, jan(5), "REVERSED", 172_800.0)]
    assert (
        collect_sorted_rows(run("transaction_lifecycle", transactions=rows)) == expected
    )
