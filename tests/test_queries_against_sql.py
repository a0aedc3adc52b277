"""Compare each query with its reference SQL, if any, on sample, edge-case and empty datasets."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.cli import get_all_queries
from tests.comparing import assert_matches_sql


def get_reference_sql(query):
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected tests' comparisons concurrently, since one alone leaves cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    data_dirs = (sample_dir, odd_dir, empty_dir)
    pool = ThreadPoolExecutor(8)
    yield {
        name: [pool.submit(compare, QUERIES[name], data_dir) for data_dir in data_dirs]
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()
