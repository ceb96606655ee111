"""Compare each job that has a reference SQL query with that query's result, row by row."""

import pytest

from hopfare.runtime import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from tests.support import (
    JOBS,
    REFERENCE_SQL,
    assert_matches_sql,
    run_jobs_concurrently,
    get_selected_jobs,
)

# (dataset fixture, rows per task). At 25 rows per task, several keys are hot and one component is oversized.
SCENARIOS = {
    "sample": ("sample", DEFAULT_ROWS_PER_TASK),
    "awkward": ("awkward", DEFAULT_ROWS_PER_TASK),
    "skewed": ("awkward", 25),
    "empty": ("empty", DEFAULT_ROWS_PER_TASK),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    fixture_name, rows_per_task = SCENARIOS[request.param]
    source = request.getfixturevalue(fixture_name)
    spark.conf.set(ROWS_PER_TASK_SETTING, rows_per_task)
    futures = run_jobs_concurrently(
        get_selected_jobs(request, comparisons=request.param),
        lambda name: assert_matches_sql(
            JOBS[name](spark, source), source, REFERENCE_SQL[name]
        ),
    )
    spark.conf.unset(ROWS_PER_TASK_SETTING)
    return futures


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_result_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("job", sorted(JOBS.keys() - REFERENCE_SQL.keys()))
def test_jobs_without_reference_sql_return_no_rows_for_empty_input(spark, empty, job):
    assert JOBS[job](spark, empty).collect() == []
