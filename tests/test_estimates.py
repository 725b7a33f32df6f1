"""Validate approximate queries and random samples against exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from cdcmart.crosscheck import expand_shared_sql
from cdcmart.operators.sampling import stratified_sample
from cdcmart.quality.queries import (
    approx_column_profile,
    approx_feed_lag,
    approx_heavy_accounts,
)
from cdcmart.reports.queries import (
    approx_active_accounts,
    approx_amount_quantiles,
    audit_sample,
)
from cdcmart.schema import TABLES
from tests.compare import connect_duckdb, get_test_data_dir, collect_sorted_rows


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_bank) -> str:
    return odd_bank if request.param == "odd" else get_test_data_dir("sf0.1")


def exact(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as conn:
        return conn.sql(expand_shared_sql(sql)).fetchall()


def assert_close_count(estimate: int, expected: int) -> None:
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


def assert_quantiles(estimates, probabilities, values) -> None:
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (
            probability - 0.005
        ) * len(values)


def test_approx_active_accounts(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """WITH $landed
        SELECT grain, date_trunc(grain, created)::DATE, count(*), count(DISTINCT account_id)
        FROM landed_rows, unnest(['day', 'week', 'month']) AS grains(grain)
        WHERE account_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_active_accounts(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert_close_count(actual[3], expected[3])


def test_approx_amount_quantiles(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """WITH $landed
        SELECT date_trunc('week', created)::DATE, txn_type, list(amount) FROM transactions
        WHERE amount IS NOT NULL AND created IS NOT NULL GROUP BY ALL ORDER BY 1, 2 NULLS FIRST""",
    )
    for actual, (*group_key, values) in zip(
        collect_sorted_rows(approx_amount_quantiles(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:5] == (*group_key, len(values), min(values), max(values))
        assert_quantiles(actual[5:], (0.5, 0.9, 0.99), values)


def test_approx_feed_lag(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """WITH $feed
        SELECT source_table, date_trunc('hour', broker_time),
               list((epoch_us(broker_time) - epoch_us(commit_time)) / 1e6)
        FROM changes WHERE commit_time IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    for actual, (*group_key, values) in zip(
        collect_sorted_rows(approx_feed_lag(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:4] == (*group_key, len(values), max(values))
        assert_quantiles(actual[4:], (0.5, 0.95, 0.99), values)


def test_approx_heavy_accounts(spark, data_dir):
    actual_rows = collect_sorted_rows(approx_heavy_accounts(spark, data_dir))
    sql_by_role = {
        "payer": "account_id FROM landed_transactions",
        "payee": "related_account_id FROM landed_transactions",
        "changed": "id FROM landed_accounts",
    }
    for role, source in sql_by_role.items():
        exact_counts = Counter(
            account
            for (account,) in exact(data_dir, f"SELECT {source}")
            if account is not None
        )
        total_rows = exact_counts.total()
        estimates = {
            account: estimate
            for name, account, estimate, _ in actual_rows
            if name == role
        }
        assert {role_total for name, *_, role_total in actual_rows if name == role} == {
            total_rows
        }
        assert {
            account
            for account, count in exact_counts.items()
            if count >= 0.002 * total_rows
        } <= set(estimates)
        for account, estimate in estimates.items():
            assert (
                exact_counts[account]
                >= 0.001 * total_rows
                >= abs(estimate - exact_counts[account])
            )


def test_approx_column_profile(spark, data_dir):
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_column_profile(spark, data_dir))
    }
    assert len(profiles) == 18
    for table in TABLES:
        for field in table.fields:
            values = [
                value
                for (value,) in exact(
                    data_dir, f"SELECT {field.name} FROM landed_{table.name}"
                )
            ]
            distinct_values = set(values) - {None}
            string_stats = (
                (values.count(""), max(map(len, distinct_values)))
                if field.kind.image_type == "string"
                else (None, None)
            )
            *counts, estimate = profiles[table.name, field.name]
            assert counts == [len(values), values.count(None), *string_stats]
            assert_close_count(estimate, len(distinct_values))


def test_audit_sample_selects_one_percent_of_each_stratum(spark, data_dir):
    population = set(
        exact(
            data_dir,
            "WITH $landed SELECT id, txn_type, status, amount FROM transactions",
        )
    )
    stratum_sizes = Counter(row[1:3] for row in population)
    sample = collect_sorted_rows(audit_sample(spark, data_dir))
    assert len({row[:4] for row in sample} & population) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert all(row[4] == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row[5] for row in sample) == pytest.approx(len(population))


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    population_df = spark.range(100_000).selectExpr(
        "id", "CAST(NULL AS STRING) AS kind"
    )

    def sample_ids(df, seed):
        return {
            row.id for row in stratified_sample(df, ["kind"], "id", 100, seed).collect()
        }

    baseline_ids = sample_ids(population_df, 1)
    assert len(baseline_ids) == 1000
    assert 440 < sum(row_id < 50_000 for row_id in baseline_ids) < 560
    assert sample_ids(population_df.repartition(3), 1) == baseline_ids
    assert len(sample_ids(population_df, 2) & baseline_ids) < 50
