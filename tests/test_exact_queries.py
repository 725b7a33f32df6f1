"""Every query with reference SQL must exactly match the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cdcmart.crosscheck import get_expected_sql
from cdcmart.operators.ordered import MIN_SLICE_ROWS
from cdcmart.registry import discover_queries
from cdcmart.session import defaults
from tests.compare import assert_matches_sql, get_test_data_dir

EXACT_QUERIES = {
    name: query for name, query in discover_queries().items() if get_expected_sql(query)
}


@pytest.fixture(scope="module")
def checks(
    request, spark, odd_bank, empty_bank
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected comparisons to a thread pool, since running them serially leaves most cores idle."""
    data_dirs = {
        "ordinary": get_test_data_dir("sf0.001"),
        "odd": odd_bank,
        "empty": empty_bank,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def check_query(name: str, data: str) -> None:
        assert_matches_sql(
            EXACT_QUERIES[name](spark, data_dirs[data]),
            get_expected_sql(EXACT_QUERIES[name]),
            data_dirs[data],
        )

    with defaults(spark, {MIN_SLICE_ROWS: "10"}):
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            (case["name"], case["data"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql(checks, name, data):
    checks[name, data].result()
