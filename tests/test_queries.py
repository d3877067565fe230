"""Queries with reference SQL must return the same rows as that SQL, and all queries must handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from heatledger.queries import all_queries
from heatledger.queries.sql import has_sql, sql_for
from tests.compare import assert_same_rows, run_sql
from tests.rows import write_tables
from tests.sessions import LARGE_TABLE_SETTINGS, override_settings

QUERIES = all_queries()
SQL_QUERY_NAMES = sorted(name for name in QUERIES if has_sql(name))

# Fitted coefficients are more sensitive than plain sums to floating-point error from summation order.
REGRESSION_QUERY_NAMES = {
    "energy_degree_day_fit",
    "weather_adjusted_savings",
    "balance_point_search",
}


def run_selected_queries(request, spark, folder):
    """Concurrently run the queries for all selected tests that use the calling fixture."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with override_settings(spark, LARGE_TABLE_SETTINGS):
        return run_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


def assert_query_matches_expected(name, results, folder):
    expected = run_sql(folder, sql_for(name))
    assert expected.num_rows > 0
    assert_same_rows(
        results[name].result(),
        expected,
        tolerance=1e-6 if name in REGRESSION_QUERY_NAMES else 1e-9,
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_empty_tables(name, empty_results):
    assert empty_results[name].result().num_rows == 0
