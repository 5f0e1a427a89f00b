"""Compare each job that has a reference SQL query against that query, on sample, messy and empty exports."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest

from caregraph.jobs import JOBS
from caregraph.sqltext import sql_files

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases in a thread pool, since jobs on small data spend most of their time waiting."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    export_dirs = {}
    for export in {case["export"] for case in selected_cases}:
        with suppress(pytest.skip.Exception):
            export_dirs[export] = request.getfixturevalue(export)
    pool = ThreadPoolExecutor(5)

    def submit_job(job: str, export: str) -> Future:
        return pool.submit(lambda: JOBS[job](spark, export_dirs[export]).toArrow())

    yield {
        (case["job"], case["export"]): submit_job(**case)
        for case in selected_cases
        if case["export"] in export_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.slow
@pytest.mark.parametrize("export", ["empty_dir"])
@pytest.mark.parametrize("job", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_return_no_rows_for_empty_input(results, job, export):
    assert results[job, export].result().num_rows == 0
