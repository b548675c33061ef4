"""Tests that every job with an exact result matches its DuckDB reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotwash.catalog import JOBS, get_reference_sql
from tests.compare import assert_matches_sql, assert_scalable_plan

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, empty_dir):
    """Yield a future per selected test case. Small jobs mostly wait, so they run concurrently."""

    def run_comparison(name: str, data_dir: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        # With empty dictionaries, Spark constant-folds all names to null, so joins on them lose
        # their join keys.
        if data_dir != empty_dir:
            assert_scalable_plan(result_df)
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
