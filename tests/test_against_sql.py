"""Check that each job with equivalent SQL returns the same rows on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.results import assert_same_rows, records, query_duckdb
from tillworks.jobs import all_jobs, equivalent_sql

JOBS = {name: job for name, job in all_jobs().items() if equivalent_sql(job)}
SESSION_FOR_DATA = {
    "sample_data": "spark",
    "awkward_data": "splitting_spark",
    "empty_data": "spark",
}
MAX_CONCURRENT_JOBS = 5


def run(name, session, folder):
    return records(JOBS[name](session, folder))


@pytest.fixture(scope="module")
def results(request):
    """Run all selected cases concurrently, since a single job on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {}
    for case in cases:
        session, folder = map(
            request.getfixturevalue, (SESSION_FOR_DATA[case["data"]], case["data"])
        )
        futures[case["name"], case["data"]] = pool.submit(
            run, case["name"], session, folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FOR_DATA)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(request, results, name, data):
    expected = query_duckdb(request.getfixturevalue(data), equivalent_sql(JOBS[name]))
    assert expected or data != "sample_data", "two empty results would prove nothing"
    assert_same_rows(results.pop((name, data)).result(), expected)
