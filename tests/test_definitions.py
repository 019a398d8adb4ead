"""Test every registered job against its reference SQL and on empty input tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import assert_same_table, run_reference_sql
from tests.conftest import LARGE_INPUT_CONF
from trendloom.registry import all_jobs, get_reference_sql
from trendloom.session import session_settings
from trendloom.sources.scratch import scratch_scope

JOBS = all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

SESSION_SETTINGS = {
    "recorded_dir": {},
    "awkward_dir": LARGE_INPUT_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_dir": {},
}

# These reports emit one row per check, pattern or option, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "expectation_report": 10,
    "scheduled_runs_with_retry": 3,
    "title_pattern_performance": 6,
    "watermark_loss_audit": 6,
}


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(name: str, tables: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        with session_settings(session, SESSION_SETTINGS[tables]), scratch_scope():
            return JOBS[name](session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            run_job, name, tables, request.getfixturevalue(tables)
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["recorded_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    expected = run_reference_sql(JOBS[name], request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, tables):
    assert len(results[name, tables].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
