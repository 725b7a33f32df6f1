"""Tests that corpus queries expressible in SQL return exactly the same results as DuckDB."""

from __future__ import annotations

import pytest

from cdcmart.crosscheck import get_expected_sql
from cdcmart.llm.queries import contamination_report, near_duplicates
from tests.compare import assert_matches_sql, get_test_data_dir


@pytest.mark.parametrize("query", [contamination_report, near_duplicates])
def test_matches_sql(spark, query):
    assert_matches_sql(
        query(spark, get_test_data_dir("sf0.001")),
        get_expected_sql(query),
        get_test_data_dir("sf0.001"),
    )
