"""Streaming sources: files arriving in a folder, or replays of stored logs."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hopfare.runtime import run_concurrently, materialize, union_all
from hopfare.schemas import SCHEMAS
from hopfare.sources.commits import DELTA, CommitLog
from hopfare.sources.folders import Folder

# The arrival timestamp column of each log.
ARRIVAL_TIMES = {
    "order_requests": "received_at",
    "order_decisions": "decided_at",
    "queue_messages": "received_at",
    "quote_replies": "replied_at",
    "cache_writes": "written_at",
}

FEWEST_BATCHES, MOST_BATCHES = 3, 1000
BATCH_BYTES_PER_CORE = 128 << 20

_SLICES = "_slices.json"
_LINES_PER_BATCH = 10**12


def follow(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files arriving in a folder, oldest first, using the table's declared schema."""
    return _rate_limited_reader(spark).schema(SCHEMAS[table]).parquet(folder)


def stream_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream queue messages from the JSON Lines files in ``folder/<task>``.

    ``received_at`` is the file's modification time. Use :func:`with_seq` to assign each message a ``seq``.
    """
    return (
        _rate_limited_reader(spark)
        .text(f"{folder}/*")
        .selectExpr(
            "_metadata.file_modification_time AS received_at",
            "element_at(split(_metadata.file_path, '/'), -2) AS task",
            "value AS body",
            "(_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start) AS origin",
        )
    )


def stream_latest_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the latest append to a stored text table, ignoring uncommitted files from interrupted jobs.

    Run the consuming job on this stream after every append, always with the same checkpoint.
    """
    delta_paths = [
        commit.path
        for commit in CommitLog(spark, folder).commits
        if commit.kind == DELTA
    ]
    commit_name = delta_paths[-1].rpartition("/")[2] if delta_paths else "none"
    # Use a glob so that the path may match nothing and a resumed batch may come from another commit.
    return _stream_reader(spark).text(f"{folder}/{{{commit_name}}}")


def with_seq(batch_df: DataFrame, version: int) -> DataFrame:
    """Assign ``seq`` to a micro-batch's lines by file time, path and position, unless it already exists."""
    if "seq" in batch_df.columns:
        return batch_df
    lines = materialize(batch_df.withColumn("line", F.monotonically_increasing_id()))
    blocks = lines.groupBy("origin").agg(
        F.min("line").alias("first"), F.count("*").alias("lines")
    )
    preceding_lines = F.sum("lines").over(Window.orderBy("origin")) - F.col("lines")
    offsets = blocks.select("origin", (preceding_lines - F.col("first")).alias("shift"))
    seq = F.col("line") + F.col("shift") + version * _LINES_PER_BATCH
    return (
        lines.join(offsets, "origin")
        .withColumn("seq", seq)
        .drop("origin", "line", "shift")
    )


def replay_logs(
    logs: Mapping[str, DataFrame],
    arrival_cols: Mapping[str, Column],
    size: int,
    folder: str,
    compression: str | None = None,
) -> Iterator[list[DataFrame]]:
    """Replay stored logs totalling about ``size`` bytes, one slice at a time, for a backfill.

    The logs are split at shared quantiles of their numeric ``arrival_cols`` and staged in ``folder``,
    once and without a shuffle. Each item holds one stream per log for the next slice; run the job on it
    until it catches up, always with the same checkpoint. Each slice is then one micro-batch, and slices
    already processed are skipped. ``compression`` overrides the session's Parquet codec for staging.

    A later replay adds slices for rows that arrived after their log's high-water mark. Changes at or
    before that mark raise an error, because those rows can no longer be replayed in order.
    """
    spark = next(iter(logs.values())).sparkSession
    staging = CommitLog(spark, folder)
    _copy_new_rows(logs, arrival_cols, size, staging, compression)
    for commit in staging.commits:
        for slice_id in range(_Copied.read(spark, commit.path).slices):
            # Use a glob so that the path may match nothing and a resumed batch may come from another slice.
            paths = {
                name: f"{commit.path}/{name}/{{slice={slice_id}}}" for name in logs
            }
            yield [
                _stream_reader(spark).schema(log.schema).parquet(paths[name])
                for name, log in logs.items()
            ]


class _Copied(NamedTuple):
    """Metadata for a staging commit: the number of slices it added and the logs' statistics at the time."""

    slices: int
    rows: int
    checksum: int | None
    last_arrivals: dict[str, int | None]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "_Copied":
        return cls(**json.loads(Folder(spark, path).read_text(_SLICES)))


def _copy_new_rows(
    logs: Mapping[str, DataFrame],
    arrival_cols: Mapping[str, Column],
    size: int,
    staging: CommitLog,
    compression: str | None,
) -> None:
    spark = next(iter(logs.values())).sparkSession
    previous = (
        _Copied.read(spark, staging.latest_path())
        if staging.commits
        else _Copied(0, 0, None, {})
    )

    def is_new(name: str) -> Column:
        last_arrival = previous.last_arrivals.get(name)
        return (
            F.lit(True)
            if last_arrival is None
            else (arrival_cols[name] > last_arrival).eqNullSafe(True)
        )

    num_batches = min(
        max(FEWEST_BATCHES, math.ceil(size / _max_batch_bytes(spark))), MOST_BATCHES
    )
    arrivals = union_all(
        log.select(
            F.lit(name).alias("log"),
            arrival_cols[name].alias("at"),
            is_new(name).alias("is_new"),
        )
        for name, log in logs.items()
    )
    arrival, is_new_row = F.col("at"), F.col("is_new")
    quantiles, row_count, checksum, old_row_count, old_checksum, *last_arrivals = (
        arrivals.agg(
            F.percentile_approx(
                F.when(is_new_row, arrival),
                [(i + 1) / num_batches for i in range(num_batches)],
            ),
            F.count("*"),
            F.bit_xor(F.xxhash64(arrival)),
            F.count_if(~is_new_row),
            F.bit_xor(F.when(~is_new_row, F.xxhash64(arrival))),
            *[F.max(F.when(F.col("log") == name, arrival)) for name in logs],
        ).first()
    )
    if (old_row_count, old_checksum) != (previous.rows, previous.checksum):
        raise ValueError(
            f"The logs have changed before the point up to which they were copied to {staging.path}:"
            " play them back into a new output, or deliver late rows through an inbox"
        )
    if staging.commits and row_count == old_row_count:
        return
    # A small increment to a large log needs fewer slices than a full replay.
    stride = max(
        min(
            row_count // max(row_count - old_row_count, 1),
            num_batches // FEWEST_BATCHES,
        ),
        1,
    )
    boundaries = (quantiles or [])[stride - 1 : -1 : stride]

    def write_slices(name: str, path: str) -> None:
        sliced_df = (
            logs[name]
            .where(is_new(name))
            .withColumn("slice", _slice_index(arrival_cols[name], boundaries))
        )
        sliced_df.write.partitionBy("slice").parquet(
            f"{path}/{name}", compression=compression
        )

    with staging.commit(full=False) as path:
        run_concurrently(spark, *[partial(write_slices, name, path) for name in logs])
        metadata = _Copied(
            len(boundaries) + 1, row_count, checksum, dict(zip(logs, last_arrivals))
        )
        Folder(spark, path).write_text(_SLICES, json.dumps(metadata._asdict()))


def _slice_index(arrival: Column, boundaries: Sequence[int], first: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` less than ``arrival``."""
    if not boundaries:
        return F.lit(first)
    mid = len(boundaries) // 2
    right = _slice_index(arrival, boundaries[mid + 1 :], first + mid + 1)
    return F.when(
        arrival <= boundaries[mid], _slice_index(arrival, boundaries[:mid], first)
    ).otherwise(right)


def _max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores new files whose modification time is more than a week old.
    return spark.readStream.option("maxFileAge", "36500d")


def _rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    return _stream_reader(spark).option("maxBytesPerTrigger", _max_batch_bytes(spark))
