import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hopfare.runtime import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text, table

CLEAN_ROWS = [
    (n, generate_text(n, 600, language), language)
    for n, language in enumerate(list(SYLLABLES) * 30, 100)
]
# The two toxic terms are synthetic placeholders.
TOXIC_ROWS = [
    (n, f"{generate_text(n)} blorfnik {generate_text(n + 1)} zunkhead", "aa")
    for n in range(300, 320)
]
NO_LANGUAGE_ROWS = [(400, None, None), (401, "0123 4567 89", "aa")]
EXACT_DUPLICATE_ROW = (500, CLEAN_ROWS[0][1].capitalize(), "aa")
NEAR_DUPLICATE_ROW = (600, CLEAN_ROWS[1][1].replace(" ", "\n", 9) + " ök", "bb")


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    pq.write_table(table(rows), output_dir / "documents.parquet")
    is_toxic = pa.array([int(row in TOXIC_ROWS) for row in rows], pa.int32())
    labels = pa.table({"doc_id": table(rows)["doc_id"], "toxic": is_toxic})
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        *NO_LANGUAGE_ROWS,
        EXACT_DUPLICATE_ROW,
        NEAR_DUPLICATE_ROW,
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows)


def ids(rows) -> set:
    return {row[0] for row in rows}


def test_each_stage_removes_expected_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus))
        removed_ids[name] = ids(previous_df.collect()) - ids(docs_df.collect())
    assert removed_ids == {
        "toxicity": ids(TOXIC_ROWS),
        "language_id": ids(NO_LANGUAGE_ROWS),
        "exact_dedup": ids(CLEAN_ROWS[:1]),
        "simhash_near_dedup": ids([NEAR_DUPLICATE_ROW]),
        "packing": set(),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, corpus, name, stage
):
    input_df = documents(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, input_df, corpus)
    assert name == "packing" or result_df.dtypes == input_df.dtypes
    assert {None, 11, 12} <= ids(result_df.collect()) <= ids(EDGE_CASE_ROWS)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_pipeline_runs_when_executors_cannot_import_package(corpus, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from hopfare.session import build_session
spark = build_session(settings={{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
print(corpus_pipeline.run(spark, {corpus!r}).select("doc_id").distinct().count())
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    stdout = subprocess.check_output(command, cwd=tmp_path, env=env, timeout=600)
    assert int(stdout.split()[-1]) == len(CLEAN_ROWS)
