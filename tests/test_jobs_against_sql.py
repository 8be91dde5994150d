"""Check that every job with a reference SQL query exactly matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from courseloom import expected_sql
from courseloom.registry import JOBS
from tests.comparison import assert_tables_equal, run_reference_query


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons concurrently, since one job on tiny tables leaves cores idle."""

    def compare(name):
        assert_tables_equal(
            JOBS[name](spark, odd_dir), run_reference_query(odd_dir, name)
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(inheritable_thread_target(spark)(compare), name)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if expected_sql.has_statement(name)]
)
def test_job_matches_reference_query(comparisons, name):
    comparisons[name].result()
