from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hopfare.runtime import (
    LoopScratch,
    run_concurrently,
    materialize,
    rows_per_task,
    scratch_scope,
    get_shared_folder,
)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_file = local_path(materialize(spark.range(3)).inputFiles()[0])
    with scratch_scope(spark):
        [df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scoped_file = local_path(df.inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            local_path(get_shared_folder(spark))
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_loop_scratch_deletes_previous_iteration_after_next_is_written(spark):
    scratch = LoopScratch(spark)
    df = spark.range(3)
    files = []
    for _ in range(3):
        with scratch.next_pass():
            df = materialize(df)
        files.append(local_path(df.inputFiles()[0]))
    assert [file.exists() for file in files] == [False, False, True] and df.count() == 3


def test_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_rows_per_task_must_be_positive(spark, task_size):
    task_size(0)
    with pytest.raises(ValueError, match="must be positive"):
        rows_per_task(spark)


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
