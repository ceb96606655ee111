"""Persisted snapshot of the master tables. All six are replaced in a single atomic commit."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hopfare.operators.audits import find_duplicate_keys
from hopfare.runtime import run_concurrently, union_all
from hopfare.schemas import MASTER_KEYS
from hopfare.sources.commits import CommitLog
from hopfare.sources.tables import Tables


class DuplicateKeyError(ValueError):
    """Raised when a master table contains duplicate keys."""


def check_unique_keys(tables: Tables) -> None:
    """Raise :class:`DuplicateKeyError` if any master table contains duplicate keys."""
    duplicates_df = union_all(
        find_duplicate_keys(tables[name], keys).select(
            F.lit(name).alias("table"), F.concat_ws(", ", *keys).alias("key")
        )
        for name, keys in MASTER_KEYS.items()
    )
    violations = sorted(
        duplicates_df.groupBy("table").agg(F.count("*"), F.min("key")).collect()
    )
    if violations:
        messages = [
            f"{table} repeats {count} key(s), such as ({key})"
            for table, count, key in violations
        ]
        raise DuplicateKeyError("; ".join(messages))


def replace_snapshot(source: Tables, folder: str) -> Tables:
    """Write the source's master tables as the new snapshot, keeping the old one if validation fails."""
    check_unique_keys(source)
    with CommitLog(source.spark, folder).commit(full=True) as path:
        snapshot = Tables(source.spark, path)
        write_actions = [
            partial(source[name].write.parquet, snapshot.location(name))
            for name in MASTER_KEYS
        ]
        run_concurrently(source.spark, *write_actions)
    return snapshot


def read_latest_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Return the latest committed snapshot in ``folder``."""
    return Tables(spark, CommitLog(spark, folder).latest_path())
