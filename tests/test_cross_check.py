"""Cross-check every query with a SQL equivalent against DuckDB, and run all queries on empty tables.

On inputs this small, runtime is dominated by single-threaded query planning. The fixtures therefore
run the checks concurrently, and each test reports the result for one query.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from launchboard.plans.cross_check import get_query_sql, list_sql_queries
from launchboard.plans.registry import discover_queries
from tests.compare import assert_matches_sql
from tests.settings import MULTI_TASK_CONF, changed_settings

QUERIES = discover_queries()
EMPTY_INPUT_ROW_COUNTS = {
    "scheduled_run_restart": 6,
    "release_digest": 9,
    "warehouse_data_tests": 103,
}


def submit_selected_checks(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run ``check`` concurrently for the query of each selected test that uses the requesting fixture."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as executor:
        return {name: executor.submit(check, name) for name in query_names}


def compare(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), get_query_sql(name), data_dir)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return submit_selected_checks(
        request, lambda name: compare(spark, name, sample_dir)
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with changed_settings(spark, MULTI_TASK_CONF):
        return submit_selected_checks(
            request, lambda name: compare(spark, name, awkward_dir)
        )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    def check_query(name: str) -> None:
        if name in list_sql_queries():
            compare(spark, name, empty_dir)
        else:
            assert QUERIES[name](
                spark, empty_dir
            ).count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    return submit_selected_checks(request, check_query)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_edge_case_rows_across_partitions(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty, name):
    on_empty[name].result()
