"""Atomic writes to a plain folder.

Each write goes to its own subfolder and becomes visible only once its empty commit marker exists::

    <folder>/commit=0000000000-full-5d1f09c2/part-*.parquet
    <folder>/commit=0000000001-delta-b7e4a630/part-*.parquet
    <folder>/_commits/0000000000-full-5d1f09c2
    <folder>/_commits/0000000001-delta-b7e4a630

An interrupted job leaves a subfolder without a marker, which readers ignore. Nothing is overwritten
or deleted, so replacing the data never affects active readers. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from hopfare.sources.folders import Folder

FULL, DELTA, _MERGED = "full", "delta", "merged"


class Commit(NamedTuple):
    """A completed write.

    A ``full`` commit replaces all earlier commits and a ``delta`` adds to them. A ``merged`` commit
    compacts the commits from the version encoded in its ``kind`` through its own version.
    """

    version: int
    kind: str
    path: str

    @property
    def merged(self) -> bool:
        return self.kind.startswith(_MERGED)

    @property
    def first(self) -> int:
        """The earliest version whose rows this commit contains or supersedes."""
        if self.merged:
            return int(self.kind.removeprefix(_MERGED))
        return 0 if self.kind == FULL else self.version


class CommitLog:
    """A folder's commit history as of when it was opened, plus commits made through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_commits")
        self.commits = sorted(self._parse(name) for name in self._markers.names())

    def _parse(self, marker_name: str) -> Commit:
        version, kind, _ = marker_name.split("-")
        return Commit(int(version), kind, f"{self.path}/commit={marker_name}")

    @property
    def version(self) -> int | None:
        """The latest version, or None before the first commit."""
        return self.commits[-1].version if self.commits else None

    def latest_path(self) -> str:
        if not self.commits:
            raise FileNotFoundError(f"Nothing has been committed at {self.path}")
        return self.commits[-1].path

    def live(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up the data as of ``version``, which defaults to the latest."""
        live_commits = []
        for commit in reversed(self.commits):
            if version is None or commit.version <= version:
                live_commits.append(commit)
                version = commit.first - 1
        return live_commits[::-1]

    def superseded_paths(self) -> list[str]:
        """Return the subfolders that a retention job may delete, along with their markers.

        The previous version is retained because a restarted stream reads it again.
        """
        older_commits = [
            commit for commit in self.commits if commit.version < self.version
        ]
        retained_commits = self.live(older_commits[-1].version) if older_commits else []
        return [
            commit.path for commit in older_commits if commit not in retained_commits
        ]

    def commit(
        self, full: bool, version: int | None = None
    ) -> AbstractContextManager[str]:
        """Yield a new path to write to, and commit it if the block exits without an error."""
        if version is None:
            version = self.version + 1 if self.commits else 0
        return self._commit(version, FULL if full else DELTA)

    def commit_merged(self, oldest: Commit) -> AbstractContextManager[str]:
        """Like :meth:`commit`, but for a compaction that replaces ``oldest`` and all later commits."""
        return self._commit(self.version, f"{_MERGED}{oldest.first}")

    @contextmanager
    def _commit(self, version: int, kind: str) -> Iterator[str]:
        marker_name = f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        commit = self._parse(marker_name)
        yield commit.path
        self._markers.touch(marker_name)
        self.commits.append(commit)
