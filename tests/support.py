"""Test helpers for writing small input tables, querying them with DuckDB, and comparing results."""

import importlib
import importlib.util
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hopfare.cli import find_jobs
from hopfare.schemas import SCHEMAS

START_TIME = datetime(2024, 3, 25, tzinfo=UTC)
JOBS = find_jobs()


def _load_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


REFERENCE_SQL = {
    name: _load_reference_sql(name) for name in JOBS if _load_reference_sql(name)
}


def run_jobs_concurrently(
    names: Iterable[str], run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run jobs in a thread pool. Jobs on small tables are mostly idle, so this saves minutes."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def get_selected_jobs(request, **param_filters) -> list[str]:
    """Return the job ``name`` of each selected test in the requesting module that matches the filters."""
    cases = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in cases if hasattr(item, "callspec")]
    return [
        case["name"]
        for case in cases
        if "name" in case and param_filters.items() <= case.items()
    ]


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START_TIME`` (midnight UTC on a Monday) plus the given offset."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(directory: Path, **rows: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(directory / f"{table}.parquet", table, rows.get(table, []))
    return str(directory)


def write_to_inbox(inbox: Path, **rows: list[tuple]) -> None:
    """Atomically add a Parquet file for each given table to a stream's input directory."""
    for table, table_rows in rows.items():
        temp_path = inbox / table / ".arriving"
        write_rows(temp_path, table, table_rows)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def run_sql(directory: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(directory: str, sql: str) -> list[tuple]:
    return run_sql(directory, sql)[1]


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset so that comparisons ignore order but count duplicates."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (extra or missing), (
        f"{len(extra)} unexpected: {sorted(extra, key=repr)[:3]}\n"
        f"{len(missing)} missing: {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, directory: str, sql: str) -> None:
    columns, rows = run_sql(directory, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)
