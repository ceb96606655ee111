from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hopfare.sources import stored
from hopfare.sources.commits import CommitLog
from hopfare.sources.stored import StoredTable
from tests.support import assert_rows_equal

SCHEMA = "id int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda **options: StoredTable(spark, tmp_path, SCHEMA, **options)


def test_unwritten_table_is_empty_and_cannot_be_opened(spark, tmp_path, reopen):
    assert reopen().version is None
    assert reopen().read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, tmp_path)


def test_replace_preserves_existing_reader_snapshot(reopen, rows):
    snapshot_df = reopen().replace(rows((1, "old"))).read()
    reopen().replace(rows((2, "new")))
    assert_rows_equal(reopen().read(), [(2, "new")])
    assert_rows_equal(snapshot_df, [(1, "old")])


def test_failed_write_leaves_table_unchanged(reopen, rows):
    reopen().replace(rows((1, "kept")))
    with pytest.raises(Exception, match="broken input"):
        reopen().replace(rows((2, "lost")).where("raise_error('broken input') IS NULL"))
    assert_rows_equal(reopen().read(), [(1, "kept")])


def test_append_is_idempotent_per_version(reopen, rows):
    reopen().append(rows((1, "first")), version=1)
    reopen().append(rows((1, "again")), version=1).append(
        rows((2, "second")), version=2
    )
    assert_rows_equal(reopen().read(), [(1, "first"), (2, "second")])
    assert_rows_equal(reopen().added_in(2), [(2, "second")])


def test_append_raises_on_stale_version(reopen, rows):
    reopen().append(rows((1, "from an earlier stream")), version=5)
    with pytest.raises(ValueError, match="lost its checkpoint"):
        reopen().append(rows((2, "new")), version=1)


def test_merge_skips_unchanged_rows(reopen, rows):
    table = reopen(keys=["id"]).create(rows((1, None), (2, "b")))
    for _ in range(2):
        table.merge(rows((1, None), (2, None), (3, "c")))
    assert table.version == 1
    assert_rows_equal(table.added_in(1), [(2, None), (3, "c")])


def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, reopen, rows
):
    monkeypatch.setattr(stored, "WRITES_BETWEEN_MERGES", 3)
    options = {"keys": ["id"], "deleted_if": "value = 'gone'"}
    snapshots = [{0: "opening", 9: "untouched"}]
    reopen(**options).create(rows(*snapshots[0].items()))
    for version in range(1, 8):
        change = {version % 4: "gone" if version % 5 == 0 else f"set in {version}"}
        snapshots.append(
            {id_: v for id_, v in (snapshots[-1] | change).items() if v != "gone"}
        )
        reopen(**options).upsert(rows(*change.items()), version)
        table = StoredTable.open(spark, tmp_path)
        superseded = {
            Path(path).name for path in CommitLog(spark, tmp_path).superseded_paths()
        }
        for read_version in (version - 1, version):
            assert_rows_equal(
                table.read(read_version), list(snapshots[read_version].items())
            )
            assert all(
                superseded.isdisjoint(Path(f).parts)
                for f in table.read(read_version).inputFiles()
            )
    assert len(superseded) == 8


def corrupt_files(files) -> int:
    """Overwrite files with zeros so that reading them fails, and return the number corrupted."""
    return sum(file.write_bytes(bytes(file.stat().st_size)) > 0 for file in files)


def test_lookup_prunes_buckets_by_key(spark, tmp_path, monkeypatch, reopen, rows):
    monkeypatch.setattr(stored, "BUCKET_BYTES", 10_000)
    large_df = spark.range(3_000).selectExpr(
        "int(id)", "if(id = 7, 'wanted', md5(string(id))) AS value"
    )
    table = (
        reopen(keys=["id"]).create(large_df).in_buckets().upsert(rows((8, "newer")), 1)
    )
    files = tmp_path.glob("*merged*/*/*.parquet")
    assert (
        corrupt_files(
            file for file in files if 7 not in pq.read_table(file)["id"].to_pylist()
        )
        >= 15
    )
    assert_rows_equal(table.lookup(rows((7, None))), [(7, "wanted")])


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(stored, "WRITES_BETWEEN_MERGES", 2)
    table = StoredTable(
        spark, tmp_path, SCHEMA, keys=["id"], deleted_if="value = 'gone'"
    )
    table.create(spark.range(3_000).selectExpr("int(id)", "md5(string(id)) AS value"))
    for version in range(1, 13):
        table.upsert(rows((version, "gone"), (0, str(version))), version)
        live_commits = CommitLog(spark, tmp_path).live()
        assert live_commits[0].version == 0 and len(live_commits) <= 4
    assert_rows_equal(table.read().where("id <= 12"), [(0, "12")])
    assert_rows_equal(table.lookup(rows((0, None), (1, None))), [(0, "12")])


def test_history_table_bounds_live_commits_and_prunes_by_day(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(stored, "WRITES_BETWEEN_MERGES", 3)
    history = StoredTable(spark, tmp_path, SCHEMA, day_column="id")
    for day in range(101, 114):
        history.append(rows((day, "event")), version=day)
        assert len(CommitLog(spark, tmp_path).live()) <= 5
    assert corrupt_files(
        file
        for file in tmp_path.glob("*merged*/*/*.parquet")
        if "part=104" not in file.parts
    )
    assert_rows_equal(history.read_days([104, 113]), [(104, "event"), (113, "event")])
