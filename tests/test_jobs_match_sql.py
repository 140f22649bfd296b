"""Check that each job matches its SQL specification on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from breachlake import specifications
from tests.support import (
    BROADCAST_LIMIT,
    JOBS,
    MANY_PARTITIONS_CONF,
    to_multiset,
    run_sql,
)

JOBS_WITH_SQL_SPEC = [name for name in JOBS if specifications.exists(name)]

# Data folder fixture and session config per scenario. "ordinary" forces large-table query plans.
SCENARIOS = {
    "ordinary": ("small_dir", {**MANY_PARTITIONS_CONF, BROADCAST_LIMIT: "-1"}),
    "hostile": ("awkward_dir", {"spark.sql.session.timeZone": "Pacific/Auckland"}),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark):
    """Run the selected jobs concurrently, since each is mostly idle on tiny tables."""
    fixture_name, conf = SCENARIOS[request.param]
    folder = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)

    def run_job_and_spec(name):
        result_df = JOBS[name](session, folder)
        return (result_df.columns, result_df.collect()), run_sql(
            folder, specifications.load_sql(name)
        )

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_job_and_spec, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPEC)
def test_job_matches_sql_spec(outcomes, name):
    (columns, rows), (expected_columns, expected_rows) = outcomes[name].result()
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
