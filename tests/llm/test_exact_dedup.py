import pytest
from pyspark.sql import functions as F

from hopfare.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_by_filter,
)
from hopfare.llm.jobs import exact_duplicates
from hopfare.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    query_documents,
    documents,
    get_physical_plan,
)
from tests.support import assert_rows_equal

# Duplicate groups of every size around the overflow points of a 4-bit counter, plus one hot key.
DUPLICATE_ROWS = [
    (1000 * size + n, f"copy {size}")
    for size in [*range(1, 35), 400]
    for n in range(size)
]


@pytest.mark.parametrize("max_filter_words", [1, 1000])
def test_marked_duplicates_match_sql_regardless_of_filter_size(spark, max_filter_words):
    rows = EDGE_CASE_ROWS + DUPLICATE_ROWS
    marked_df = mark_exact_duplicates(documents(spark, rows), max_filter_words)
    assert_rows_equal(marked_df, query_documents(rows, EXACT_DUPLICATES))


def test_job_matches_sql(spark, sample):
    rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    assert_rows_equal(
        exact_duplicates(spark, sample), query_documents(rows, EXACT_DUPLICATES)
    )


def test_lowercases_only_ascii_and_keeps_max_id(spark):
    rows = [
        (1, "Ab É"),
        (2, "aB É"),
        (3, "ab é"),
        (4, None),
        (None, ""),
        (5, "x"),
        (5, "x"),
    ]
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, rows)).drop("text_sha256"),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 1, True),
            (4, 4, 2, True),
            (None, 4, 2, False),
            (5, 5, 2, True),
            (5, 5, 2, False),
        ],
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    input_df = documents(spark, EDGE_CASE_ROWS + DUPLICATE_ROWS)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    expected = query_documents(
        EDGE_CASE_ROWS + DUPLICATE_ROWS,
        f"SELECT doc_id FROM ({EXACT_DUPLICATES}) WHERE kept",
    )
    assert_rows_equal(deduped_df.select("doc_id"), expected)
    assert not any(
        name in get_physical_plan(deduped_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_second_pass_hashes_text_once_per_branch(spark, sample):
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    assert get_physical_plan(deduped_df).count("sha2(") == 2


def test_most_unique_rows_skip_shuffle(spark):
    hashed_df = spark.range(20_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("text_sha256")
    )
    unique_df, candidates_df = split_by_filter(hashed_df, 20_000, 1_000_000)
    assert 0 < candidates_df.count() < 400
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
