"""Runtime utilities for task sizing, scratch storage and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopfare.sources.folders import ScratchFolder

ROWS_PER_TASK_SETTING = "spark.hopfare.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_scratch_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key, or edges per graph partition, for a single task.

    Larger groups are split across tasks. The setting affects query plans, never results.
    """
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    if max_rows < 1:
        raise ValueError(f"{ROWS_PER_TASK_SETTING} must be positive, not {max_rows}")
    return max_rows


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hopfare-"))
    return sc.getCheckpointDir()


@cache
def _get_session_scratch(spark: SparkSession, parent: str) -> ScratchFolder:
    return ScratchFolder(spark, parent)


def _get_current_scratch(spark: SparkSession) -> ScratchFolder:
    return _scratch_scope.get() or _get_session_scratch(spark, get_shared_folder(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when its scope or the application exits."""
    return f"{_get_current_scratch(spark).path}/{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: ScratchFolder | None) -> Iterator[None]:
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running streams don't leak storage."""
    folder = ScratchFolder(spark, get_shared_folder(spark))
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


def persistent_scratch() -> AbstractContextManager[None]:
    """Exempt scratch tables written inside the block from cleanup by any enclosing scope."""
    return _use_scratch_folder(None)


class LoopScratch:
    """Scratch storage for a loop that retains only the output of its last ``keep`` iterations."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark = spark
        self._keep = keep
        self._folders = []

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        self._folders.append(
            ScratchFolder(self._spark, _get_current_scratch(self._spark).path)
        )
        with _use_scratch_folder(self._folders[-1]):
            yield
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, whereas estimates would grow with every loop iteration. ``compression`` overrides
    the session's Parquet codec.
    """
    path = new_scratch_path(rows.sparkSession)
    # Dictionary encoding adds overhead and can shrink millions of rows below the broadcast threshold.
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, compression: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_cols), compression),
        observation.get,
    )


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before running expensive per-row work on a few files."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def submit_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Run a Spark action asynchronously, inheriting the caller's job group and scratch scope."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them before returning or raising."""
    futures = [submit_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
