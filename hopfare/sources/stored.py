"""Fault-tolerant result tables that support overwrite, append and upsert.

Frequently written tables are compacted periodically. Compaction is size-tiered: an older commit is
included only once the newer commits are at least as large, so each row is rewritten a logarithmic number
of times and a reader opens a logarithmic number of commits. Compacted rows are partitioned by key bucket
or by day, which lets readers prune partitions.
"""

import json
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hopfare.operators.skew import can_broadcast, first_per_key, prefilter_by_keys
from hopfare.runtime import materialize_counted, new_scratch_path
from hopfare.sources.commits import DELTA, FULL, Commit, CommitLog
from hopfare.sources.folders import Folder

WRITES_BETWEEN_MERGES = 8
BUCKET_BYTES = 64 << 20

# Compressed text files are not splittable, so cap their length.
LINES_PER_COMPRESSED_FILE = 50_000

_DESCRIPTION = "_table.json"

# A bucket ID is a 1 bit followed by the leading bits of the key hash, so bucket 1 covers every row.
_PART, _WHOLE, _MOST_BUCKET_BITS = "part", 1, 18


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    With ``keys``, a row in a later commit replaces the row with the same key in earlier commits, or
    deletes it if it matches the SQL condition ``deleted_if``. Lookups use all key columns, or those
    in ``lookup_by``. A table without keys can be filtered by the day numbers in ``day_column``.
    ``compression`` overrides the session's codec.
    """

    keys: Sequence[str] = ()
    lookup_by: Sequence[str] = ()
    day_column: str | None = None
    deleted_if: str = "false"
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compression: str | None = None


class StoredTable:
    """A table stored as a folder of commits. Rows are projected and cast to its schema on write.

    Writes with a ``version`` are idempotent: retrying one after a restart is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, **layout
    ):
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.layout = TableLayout(**layout)
        self._spark = spark
        self._folder = CommitLog(spark, path)
        self._sizes: dict[Commit, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table with the schema and layout of its latest commit."""
        latest_folder = Folder(spark, CommitLog(spark, path).latest_path())
        metadata = json.loads(latest_folder.read_text(_DESCRIPTION))
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    @property
    def version(self) -> int | None:
        """The latest version, or None if the table has never been written."""
        return self._folder.version

    def has(self, version: int | None) -> bool:
        """Return whether ``version`` is already committed. Only the latest version may be retried."""
        if version is None or self.version is None:
            return False
        if version < self.version:
            raise ValueError(
                f"{self._folder.path} is at version {self.version}, past {version}:"
                " it belongs to another job, or its stream has lost its checkpoint"
            )
        return version == self.version

    def versions_after(self, version: int | None) -> list[int]:
        """Return the versions after ``version`` in ascending order, or all versions if it is None."""
        versions = {commit.version for commit in self._folder.commits}
        return sorted(v for v in versions if version is None or v > version)

    def last_replaced(self) -> int | None:
        """Return the latest version written by :meth:`create` or :meth:`replace`."""
        return max(
            (c.version for c in self._folder.commits if c.kind == FULL), default=None
        )

    def create(self, rows: DataFrame) -> "StoredTable":
        """Write ``rows`` as version 0 if the table does not exist."""
        return self.replace(rows) if self.version is None else self

    def replace(self, rows: DataFrame) -> "StoredTable":
        """Overwrite the table with ``rows``."""
        self._write(rows, self._folder.commit(full=True))
        return self

    def append(self, rows: DataFrame, version: int | None = None) -> "StoredTable":
        """Append ``rows`` without modifying existing files."""
        if not self.has(version):
            self._write(rows, self._folder.commit(full=False, version=version))
        if version is not None or self.layout.keys:
            self._merge_if_due()
        return self

    def upsert(self, rows: DataFrame, version: int | None = None) -> "StoredTable":
        """Insert or update rows by key. Keys in ``rows`` must be unique and non-null."""
        if not self.layout.keys:
            raise ValueError(f"{self._folder.path} has no keys to upsert by")
        return self.append(rows, version)

    def in_buckets(self) -> "StoredTable":
        """Eagerly partition a large, newly created table by key bucket to speed up later lookups."""
        commits = self._folder.live()
        if commits[0].kind == FULL and self._size(commits[:1]) > BUCKET_BYTES:
            self._merge(commits)
        return self

    def merge(self, rows: DataFrame) -> "StoredTable":
        """Upsert only new or changed rows, and skip the write if there are none."""
        stored_df = self.read().toDF(*[f"stored_{name}" for name in self.schema.names])
        is_unchanged = F.expr(
            " AND ".join(f"{name} <=> stored_{name}" for name in self.schema.names)
        )
        changed_df, count = materialize_counted(
            rows.join(stored_df.hint("merge"), is_unchanged, "left_anti")
        )
        return self.upsert(changed_df) if count else self

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._present(self._latest_rows(self._folder.live(version)))

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``, reading only the matching buckets."""
        commits = self._folder.live(version)
        keys = self._keys_in(keys_df).distinct()
        df = self._scan_buckets(commits, keys).join(keys, keys.columns, "left_semi")
        if len(commits) > 1:
            df = first_per_key(df, self.layout.keys, [F.desc("commit")])
        return self._present(df)

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of :meth:`lookup` that may include superseded rows and false positives.

        This avoids shuffling stored rows, which suits callers that join on the exact keys afterwards.
        """
        keys = self._keys_in(keys_df)
        return self._present(
            prefilter_by_keys(self._scan_buckets(self._folder.live(), keys), keys)
        )

    def read_days(self, days: Collection[int], version: int | None = None) -> DataFrame:
        """Read the rows for ``days``. Partition pruning applies to all but the newest commits."""
        df = self._scan(self._folder.live(version)).where(
            _in_predicate(self.layout.day_column, days)
        )
        return self._present(df.where(_in_predicate(_PART, {_WHOLE, *days})))

    def added_in(self, *versions: int) -> DataFrame:
        """Return the rows appended or upserted in the given versions."""
        commits = [
            c for c in self._folder.commits if c.version in versions and c.kind == DELTA
        ]
        return self._scan(commits).select(*self.schema.names)

    @property
    def _lookup_keys(self) -> Sequence[str]:
        return self.layout.lookup_by or self.layout.keys

    @property
    def _has_parts(self) -> bool:
        return bool(self.layout.keys or self.layout.day_column)

    def _bucket(self, bits: int) -> Column:
        prefixed_hash = F.xxhash64(*self._lookup_keys).bitwiseOR(F.lit(-(1 << 63)))
        return F.shiftrightunsigned(prefixed_hash, 63 - bits)

    def _keys_in(self, df: DataFrame) -> DataFrame:
        return df.to(StructType([self.schema[name] for name in self._lookup_keys]))

    def _scan_buckets(self, commits: Sequence[Commit], keys: DataFrame) -> DataFrame:
        df = self._scan(commits)
        if self._size([commit for commit in commits if commit.merged]) > BUCKET_BYTES:
            leaf_buckets = (
                keys.select(self._bucket(_MOST_BUCKET_BITS)).distinct().collect()
            )
            shifts = range(_MOST_BUCKET_BITS + 1)
            df = df.where(
                _in_predicate(
                    _PART, {bucket >> n for (bucket,) in leaf_buckets for n in shifts}
                )
            )
        return df

    def _size(self, commits: Sequence[Commit]) -> int:
        for commit in set(commits) - self._sizes.keys():
            self._sizes[commit] = Folder(self._spark, commit.path).size()
        return sum(self._sizes[commit] for commit in commits)

    def _merge_if_due(self) -> None:
        commits = self._folder.live()
        if sum(commit.kind == DELTA for commit in commits) >= WRITES_BETWEEN_MERGES:
            start = [commit.kind for commit in commits].index(DELTA)
            while start and self._size([commits[start - 1]]) <= self._size(
                commits[start:]
            ):
                start -= 1
            self._merge(commits[start:])

    def _merge(self, commits: Sequence[Commit]) -> None:
        df = self._latest_rows(commits)
        partition_cols = list(self.layout.partition_by)
        if commits[0].first == 0:
            df = self._present(df)
        if self._has_parts:
            bits = min(
                (self._size(commits) // BUCKET_BYTES).bit_length(), _MOST_BUCKET_BITS
            )
            partition_value = (
                self._bucket(bits)
                if self.layout.keys
                else F.col(self.layout.day_column)
            )
            df = df.withColumn(_PART, partition_value)
            partition_cols = [_PART, *partition_cols]
        with self._folder.commit_merged(commits[0]) as path:
            writer = self._writer(df.hint("rebalance", *partition_cols)).partitionBy(
                *partition_cols
            )
            writer.save(path, self.layout.file_format)
            self._describe(path)

    def _write(self, rows: DataFrame, commit: AbstractContextManager[str]) -> None:
        writer = self._writer(rows.to(self.schema)).partitionBy(
            *self.layout.partition_by
        )
        with commit as path:
            writer.save(
                f"{path}/{_PART}={_WHOLE}" if self._has_parts else path,
                self.layout.file_format,
            )
            self._describe(path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if not self.layout.compression:
            return rows.write
        writer = rows.write.option("compression", self.layout.compression)
        if self.layout.file_format == "text":
            return writer.option("maxRecordsPerFile", LINES_PER_COMPRESSED_FILE)
        return writer

    def _describe(self, path: str) -> None:
        metadata = {"schema": self.schema.jsonValue(), **asdict(self.layout)}
        Folder(self._spark, path).write_text(_DESCRIPTION, json.dumps(metadata))

    def _latest_rows(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row per key, without sorting the oldest commit if there are few updates.

        Broadcasting depends on the row count, because small files can hold too many rows to broadcast.
        """
        keys = list(self.layout.keys)
        if not keys or len(commits) < 2:
            return self._scan(commits).select(*self.schema.names)
        updates_df = self._scan(commits[1:])
        right_df = (
            updates_df
            if can_broadcast(self._spark, updates_df.count())
            else updates_df.hint("merge")
        )
        unchanged_df = self._scan(commits[:1]).join(right_df, keys, "left_anti")
        if len(commits) > 2:
            updates_df = first_per_key(updates_df, keys, [F.desc("commit")])
        return updates_df.unionByName(unchanged_df).select(*self.schema.names)

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.where(f"({self.layout.deleted_if}) IS NOT TRUE").select(
            *self.schema.names
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, including the ``commit`` and ``part`` partition columns."""
        options = {"basePath": self._folder.path} if commits else {}
        schema = StructType([*self.schema])
        if self._has_parts:
            schema.add("commit", "string").add(_PART, "long")
        paths = [commit.path for commit in commits]
        return self._spark.read.load(paths, self.layout.file_format, schema, **options)


def _in_predicate(column: str, values: Collection[int]) -> str:
    """Build a SQL ``IN`` predicate. Unlike ``isin``, it needs one JVM call for any number of values."""
    return f"{column} IN ({', '.join(map(str, values))})" if values else "false"


class OutputFolder:
    """The root folder for a job's output tables. Defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | str, **layout) -> StoredTable:
        """Declare an output table. ``layout`` accepts the fields of :class:`TableLayout`."""
        return StoredTable(self.spark, self.path(name), schema, **layout)

    def lines(self, name: str, compression: str | None = None) -> StoredTable:
        """Declare a text table with a single string column ``value``, stored as one line per row."""
        return self.table(
            name, "value string", file_format="text", compression=compression
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        return self.table(name, rows.schema).replace(rows).read()

    def has(self, name: str) -> bool:
        return CommitLog(self.spark, self.path(name)).version is not None

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an existing table in this folder."""
        return StoredTable.open(self.spark, self.path(name)).read()
