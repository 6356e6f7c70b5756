"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from halfstar.cli import discover_jobs
from tests.helpers import REFERENCE_SQL, assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Jobs mostly wait on small inputs, so run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_job(name, data_dir):
        return discover_jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir", "small_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), REFERENCE_SQL[name])
    assert_tables_equal(results[name, tables].result(), expected)
