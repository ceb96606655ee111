"""Utilities for handling data skew, where one key holds a large share of all rows.

Joins against stored tables don't need these: adaptive query execution (AQE) splits their skewed partitions.
AQE can't do so for windows, or for a join whose other side is an aggregate on the join key.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopfare.runtime import materialize, materialize_with_metrics, rows_per_task

MOST_BROADCAST_KEYS = 200_000

# Salted keys hash to arbitrary partitions, so several small buckets balance better than one large one.
SALTS_PER_TASK = 8

_COUNTING_BUCKETS = 1 << 14

# Use fewer buckets for metrics observed during a write, because every task reports its own counts.
_REPORTED_BUCKETS = 1 << 10

# A 16 MB Bloom filter, which gives eight bits per key at 16 million keys.
_FILTER_BLOCKS = 1 << 17
_WORDS_PER_BLOCK = 16
_BITS_PER_KEY = 4


class HotKeys(NamedTuple):
    """Skewed keys that have too many rows for a single task."""

    keys: DataFrame
    """The key columns and ``_tasks``, the number of tasks that each key needs."""

    tasks: int
    """The total number of tasks needed across all hot keys."""


def num_tasks_for_rows(spark: SparkSession, rows: Column) -> Column:
    """Return the number of tasks needed to process the given row count."""
    return F.ceil(rows / rows_per_task(spark)).cast("int")


def can_broadcast(spark: SparkSession, count: float) -> bool:
    """Return whether a narrow table of ``count`` rows is small enough to broadcast."""
    return count <= min(MOST_BROADCAST_KEYS, rows_per_task(spark))


def with_join_hint(lookup: DataFrame, count: float) -> DataFrame:
    """Apply a join strategy hint to a narrow lookup table of ``count`` rows with unique keys.

    Use a broadcast join if it is small, or a shuffle hash join if each partition fits in a task, which avoids
    sorting the large side. Otherwise leave Spark to use a sort-merge join, which can spill.
    """
    spark = lookup.sparkSession
    if can_broadcast(spark, count):
        return F.broadcast(lookup)
    if count <= rows_per_task(spark) * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        return lookup.hint("shuffle_hash")
    return lookup


def hot_among(key_counts: DataFrame) -> HotKeys | None:
    """Return the hot keys given a row ``count`` per key, or None if there are none."""
    num_tasks = num_tasks_for_rows(key_counts.sparkSession, F.col("count"))
    hot_keys = (
        key_counts.withColumn("_tasks", num_tasks).where("_tasks > 1").drop("count")
    )
    hot_keys, metrics = materialize_with_metrics(
        hot_keys, keys=F.count("*"), tasks=F.sum("_tasks")
    )
    if not metrics["keys"]:
        return None
    return HotKeys(with_join_hint(hot_keys, metrics["keys"]), metrics["tasks"])


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that exceed the per-task row limit, or None if there are none."""
    return hot_among(rows.groupBy(*keys).count())


def rows_per_key_bound(keys: Sequence[str]) -> Column:
    """Return an upper bound on the rows per key, as an aggregate to observe during a write.

    The bound is the size of the largest hash bucket. The sketch tracks every bucket, so that size is exact.
    """
    num_buckets = F.lit(_REPORTED_BUCKETS)
    largest_bucket = F.call_function(
        "approx_top_k", F.pmod(F.hash(*keys), num_buckets), F.lit(1), num_buckets
    )
    return F.coalesce(F.get(largest_bucket, 0)["count"], F.lit(0))


def most_rows_per_key(
    rows: DataFrame, keys: Sequence[str], known: float = math.inf
) -> int:
    """Return an upper bound on the rows per key, counting by hash bucket to avoid shuffling the keys.

    The scan is skipped if an existing bound, ``known``, already fits in one task.
    """
    if known <= rows_per_task(rows.sparkSession):
        return int(known)
    bucket_counts = rows.groupBy(
        F.pmod(F.hash(*keys), F.lit(_COUNTING_BUCKETS))
    ).count()
    return bucket_counts.agg(F.max("count")).first()[0] or 0


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, plus some false positives, without shuffling ``rows``.

    The columns of ``keys`` must have the same types in ``rows``. Only a Bloom filter of bounded size is
    broadcast, so the false positive rate grows with the number of keys.
    """

    def extract_hash_bits(start_bit: int, num_values: int) -> Column:
        return (
            F.shiftright(F.xxhash64(*keys.columns), start_bit)
            .bitwiseAND(num_values - 1)
            .cast("int")
        )

    offsets = [extract_hash_bits(6 * n, 64) for n in range(_BITS_PER_KEY)]
    bits = [F.call_function("shiftleft", F.expr("1L"), offset) for offset in offsets]
    position_columns = {
        "_block": extract_hash_bits(40, _FILTER_BLOCKS),
        "_word": extract_hash_bits(32, _WORDS_PER_BLOCK),
        "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
    words = F.array(
        *[F.expr(f"bit_or(if(_word = {n}, _mask, 0))") for n in range(_WORDS_PER_BLOCK)]
    )
    # Repartition before aggregating: a key's bit positions are much cheaper to shuffle than a partial block.
    bloom_filter = (
        keys.withColumns(position_columns)
        .repartition("_block")
        .groupBy("_block")
        .agg(words.alias("_words"))
    )
    probed = rows.withColumns(position_columns).join(
        F.broadcast(materialize(bloom_filter)), "_block"
    )
    return probed.where("(_words[_word] & _mask) = _mask").select(*rows.columns)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    count: float = math.inf,
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` table with unique keys. ``count`` is its row count, if known.

    Rows matching ``hot_keys`` are salted by a hash of ``seq`` to spread them across tasks, and the lookup row
    is replicated for each salt. Salting is deterministic, so a retried task assigns the same salts.
    """
    keys = list(keys)
    if hot_keys is None or can_broadcast(rows.sparkSession, count):
        return rows.join(with_join_hint(lookup, count), keys, "left")
    num_salts = F.coalesce(F.col("_tasks") * SALTS_PER_TASK, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys.keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_tasks")
        )

    salted_rows = add_salt(rows, F.pmod(F.hash("seq"), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(
        with_join_hint(replicated_lookup, count), [*keys, "_salt"], "left"
    ).drop("_salt")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles only a few rows per hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(f"place <= {limit}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_per_key(rows, keys, order, 1).drop("place")
