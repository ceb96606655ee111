"""Jobs are idempotent: commit failures, retries and a rerun yield the same tables as a clean run."""

import inspect
from itertools import count
from pathlib import Path

import pytest

from hopfare.sources.folders import Folder
from hopfare.sources.stored import OutputFolder
from tests.support import (
    JOBS,
    assert_rows_equal,
    to_multiset,
    run_jobs_concurrently,
    get_selected_jobs,
)

JOBS_WITH_OUTPUT = [
    name
    for name, job in JOBS.items()
    if "output" in inspect.signature(job).parameters
    and not job.__module__.endswith("models")
]
INJECTED_FAILURE_MESSAGE = "stopped by the test"


def read_stored_tables(spark, folder: Path) -> dict:
    table_names = {
        commits_dir.parent.name for commits_dir in folder.glob("*/_commits")
    } - {"snapshot"}
    return {
        name: to_multiset(OutputFolder(spark, folder).read(name))
        for name in table_names
    }


@pytest.fixture(scope="module")
def trials(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    remaining_commits = {}
    original_touch = Folder.touch

    def commit_or_fail(commits_dir: Folder, marker: str) -> None:
        job, run = Path(commits_dir.path).relative_to(root).parts[:2]
        if run == "stopped" and next(remaining_commits[job], None) is None:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_touch(commits_dir, marker)

    def check_recovery(name: str) -> None:
        clean_dir = root / name / "clean"
        interrupted_dir = root / name / "stopped"
        for max_commits in count():
            remaining_commits[name] = iter(range(max_commits))
            try:
                JOBS[name](spark, awkward, interrupted_dir)
                break
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
        remaining_commits[name] = count()
        assert_rows_equal(
            JOBS[name](spark, awkward, interrupted_dir),
            JOBS[name](spark, awkward, clean_dir),
        )
        assert read_stored_tables(spark, interrupted_dir) == read_stored_tables(
            spark, clean_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "touch", commit_or_fail)
        return run_jobs_concurrently(get_selected_jobs(request), check_recovery)


@pytest.mark.parametrize("name", JOBS_WITH_OUTPUT)
def test_job_is_idempotent_across_failures_and_reruns(trials, name):
    trials[name].result()
