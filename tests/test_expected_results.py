"""Check that every job with a reference SQL query returns exactly that query's result.

On tables this small, Spark planning and scheduling dominate the runtime, so all selected cases
run concurrently in a thread pool and each test waits only for its own future.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starload.plans.directory import discover_jobs
from starload.plans.expected import load_expected_sql
from tests.comparison import assert_matches_sql

JOBS = discover_jobs()
EXPECTED = load_expected_sql()
CASES = [
    *((name, folder) for name in EXPECTED for folder in ("small_dir", "odd_dir")),
    *((name, "empty_dir") for name in JOBS),
]


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    if name in EXPECTED:
        assert_matches_sql(result_df, EXPECTED[name], data_dir)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir, empty_dir):
    # Disable auto-broadcast so edge cases exercise the shuffle and salted joins used at scale.
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "small_dir": (spark, small_dir),
        "odd_dir": (no_broadcast_session, odd_dir),
        "empty_dir": (spark, empty_dir),
    }
    selected = [item for item in request.session.items if item.module is request.module]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected:
        name = item.callspec.params["name"]
        folder = item.callspec.params["folder"]
        session, data_dir = setups[folder]
        futures[name, folder] = pool.submit(check, session, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_returns_expected_rows(outcomes, name, folder):
    outcomes[name, folder].result()
