"""Check that sketch-based estimates stay within their error bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from hopfare.operators.estimates import estimate_active_customers, compute_quantiles
from hopfare.plans import reports, reports_sql
from tests.support import fetch_sql_rows


def assert_quantiles(
    rows, values_by_key: dict, probabilities: list[float], slack: float
) -> None:
    assert sorted(row[0] for row in rows) == sorted(values_by_key)
    for key, count, *estimates in rows:
        values = values_by_key[key]
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values) / count
                >= probability - slack
            )
            assert (
                sum(value < estimate for value in values) / count <= probability + slack
            )


@pytest.fixture(params=["sf0.1", "awkward"])
def source(request, data_dir, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_dir / request.param)


def test_quote_latency(spark, source):
    latencies = dict(fetch_sql_rows(source, reports_sql.QUOTE_LATENCIES_BY_DAY))
    rows = reports.approx_quote_latency(spark, source).collect()
    assert_quantiles(rows, latencies, [0.5, 0.95, 0.99], slack=0.002)


def test_price_quantiles(spark, source):
    prices = dict(fetch_sql_rows(source, reports_sql.QUOTED_PRICES_BY_STORE))
    rows = reports.approx_price_quantiles(spark, source).collect()
    assert_quantiles(rows, prices, [0.5, 0.9, 0.99], slack=0.005)


def test_quantiles_for_single_group_across_many_partitions(spark):
    values_df = spark.range(300_000, numPartitions=40).selectExpr(
        "0 AS key", "hash(id) AS value"
    )
    rows = compute_quantiles(
        values_df, "key", "value", {"p50": 0.5, "p99": 0.99}
    ).collect()
    assert_quantiles(
        rows, {0: values_df.toArrow()["value"].to_pylist()}, [0.5, 0.99], slack=0.002
    )


def test_active_customers(spark, source):
    estimates = sorted(reports.approx_active_customers(spark, source).collect())
    exact = sorted(fetch_sql_rows(source, reports_sql.EXACT_ACTIVE_CUSTOMERS))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_active_customers_at_high_cardinality(spark):
    """Each day has 30,000 customers, of whom 10,000 are new."""
    requests_df = spark.range(300_000).select(
        F.lit("shop").alias("id_store"),
        F.expr("string(id div 30000 * 10000 + id % 30000) AS id_user"),
        F.expr("timestamp_seconds(id div 30000 * 86400) AS received_at"),
    )
    estimates = [
        row.customers_7d
        for row in sorted(estimate_active_customers(requests_df, 7).collect())
    ]
    assert estimates == pytest.approx(
        [30_000 + 10_000 * min(n, 6) for n in range(10)], rel=0.05
    )


@pytest.mark.parametrize("rows_per_task", [1_000, 2])
def test_quantiles_preserve_decimal_precision_of_large_values(
    spark, task_size, rows_per_task
):
    task_size(rows_per_task)
    values_df = spark.range(1, 11).selectExpr(
        "0 AS key", f"id * 0.01 + {10**17} AS value"
    )
    [row] = compute_quantiles(
        values_df, "key", "value", {"p50": 0.5, "p99": 0.99}
    ).collect()
    assert list(map(str, row)) == [
        "0",
        "10",
        "100000000000000000.05",
        "100000000000000000.10",
    ]
