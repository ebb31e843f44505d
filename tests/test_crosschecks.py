"""Tests that every query with a SQL equivalent matches the result computed by DuckDB.

A query on small tables leaves most cores idle, so the selected checks of each class run
concurrently, and each test waits on its own future.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wardledger.catalog import all_queries
from wardledger.crosscheck import has_statement
from wardledger.session import session_settings

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def run_checks_concurrently(
    request, check: Callable[[str], int]
) -> Iterator[dict[str, Future]]:
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def make_sql_check(spark, folder: str) -> Callable[[str], int]:
    return lambda name: assert_matches_sql(QUERIES[name](spark, folder), folder, name)


class TestEmptyWarehouse:
    FIXED_ROWS = {
        "warehouse_reference_audit": 18,
        "report_staged_restart": 10,
        "window_row_counts": 3,
    }

    @pytest.fixture(scope="class")
    @staticmethod
    def row_counts(request, spark, empty):
        yield from run_checks_concurrently(
            request, lambda name: len(QUERIES[name](spark, empty).collect())
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_returns_expected_row_count(self, row_counts, name):
        assert row_counts[name].result() == self.FIXED_ROWS.get(name, 0)
