import random
import zlib

import pandas as pd
import pytest

from hopfare.llm import sharding
from hopfare.llm.jobs import balanced_shards
from hopfare.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split
from tests.support import assert_rows_equal

# Vary both text length and word length so that byte, token and row counts are not proportional.
VARIABLE_LENGTH_ROWS = [
    (
        n,
        f"{n} "
        + generate_text(
            n, int(random.Random(n).lognormvariate(3, 1)), "aa" if n % 3 else "cc"
        ),
    )
    for n in range(3000)
]


def run_sharding(spark, rows: list[tuple], shards: int = 8) -> pd.DataFrame:
    input_df = documents(spark, rows)
    result = (
        assign_shards(input_df, shards, carry=[input_df["text"]]).toArrow().to_pandas()
    )
    for _, shard in result.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    return result


def max_relative_deviation(result: pd.DataFrame, column: str) -> float:
    shard_totals = result.assign(rows=1).groupby("shard")[column].sum()
    return (shard_totals / shard_totals.mean() - 1).abs().max()


@pytest.mark.parametrize("lane_groups", [32, 1000])
def test_balances_bytes_tokens_and_rows(spark, monkeypatch, lane_groups):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", lane_groups)
    result = run_sharding(
        spark,
        VARIABLE_LENGTH_ROWS
        + [(10_000 + n, generate_text(n % 4, 100)) for n in range(160)],
    )
    assert set(result["shard"]) == set(range(8))
    assert result.groupby("text")["shard"].nunique().max() == 1
    assert max_relative_deviation(result, "size") < 0.01
    assert (
        max_relative_deviation(result, "tokens") < 0.05
        and max_relative_deviation(result, "rows") < 0.05
    )


def test_splits_duplicate_group_larger_than_shard(spark):
    result = run_sharding(
        spark,
        VARIABLE_LENGTH_ROWS
        + [(n % 2 or None, generate_text(0, 40)) for n in range(1500)],
    )
    assert len(result) == 4500 and max_relative_deviation(result, "size") < 0.01


def test_balances_bytes_when_one_third_of_rows_are_empty(spark):
    result = run_sharding(
        spark, VARIABLE_LENGTH_ROWS + [(10_000 + n, "") for n in range(1500)]
    )
    assert result.groupby("text")["shard"].nunique().max() == 1
    assert max_relative_deviation(result, "size") < 0.01


def test_edge_case_assignments_are_independent_of_partitioning(spark, configure):
    baseline = assign_shards(documents(spark, EDGE_CASE_ROWS), 3).collect()
    expected_sizes = [
        (id_, len((text or "").encode()) + 1, len(split(text)) + 1)
        for id_, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal([row[:3] for row in baseline], expected_sizes)
    configure("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(
        assign_shards(documents(spark, EDGE_CASE_ROWS[::-1]), 3), baseline
    )


def test_written_shards_contain_every_row(spark, tmp_path):
    write_shards(documents(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), 2)
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        EDGE_CASE_ROWS,
    )


def test_job_returns_every_document_with_checksum(spark, sample):
    texts_df = spark.read.parquet(f"{sample}/documents.parquet").selectExpr(
        "doc_id", "binary(text)"
    )
    expected = [
        (id_, len(data) + 1, zlib.crc32(data), "bytes", None)
        for id_, data in texts_df.collect()
    ]
    assert_rows_equal(balanced_shards(spark, sample).drop("shard", "slot"), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_sharding(spark, []).empty
