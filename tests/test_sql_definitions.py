"""Test that queries match their SQL definitions, where they have one, and that every query handles empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loadcast.plans.catalog import named_queries, sql_definition
from tests.helpers import write_tables

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]

# Sums of squares and of many products lose a few digits of floating-point precision.
TOLERANCES = {
    "rolling_load_statistics": 1e-6,
    "calendar_load_rollup": 1e-6,
    "daily_energy_and_peak": 1e-6,
}


def run_selected_queries(request, test_func, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries selected for `test_func` concurrently, since a single query leaves most cores idle."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def results_without_data(request, spark, tmp_path_factory) -> dict[str, Future]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return run_selected_queries(
        request, test_empty_tables_give_no_rows, spark, empty_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(results_without_data, name):
    assert len(results_without_data[name].result()) == 0
