"""Monitoring metrics built from sketches and counts, which combine map-side before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.functions.times import utc_day
from hopfare.operators.timeline import Timeline, running_sum
from hopfare.runtime import materialize
from hopfare.schemas import STOCK_KEY

# HyperLogLog sketches with 2^14 registers estimate distinct counts with about 0.8% standard error.
HLL_LG_CONFIG_K = 14


def estimate_active_customers(requests: DataFrame, window_days: int) -> DataFrame:
    """Per store and day with requests, count them and estimate distinct customers over a rolling window.

    Requests are scanned once into one HLL sketch per store and day. Only the sketches are then merged.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("id_user"), HLL_LG_CONFIG_K)
    return (
        requests.dropna(subset=["id_store", "id_user"])
        .groupBy("id_store", utc_day("received_at").alias("seen_on"))
        .agg(F.count("*").alias("requests"), sketch.alias("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy("id_store", F.date_add("seen_on", "age").alias("day"))
        .agg(
            F.expr("sum(requests) FILTER (WHERE age = 0) AS requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"customers_{window_days}d"
            ),
        )
        .where("requests IS NOT NULL")
    )


def find_hot_stock_keys(requests: DataFrame, share_denominator: int) -> DataFrame:
    """Return the product-store keys that account for at least ``1 / share_denominator`` of requests.

    Counts are exact: each task shuffles only one partial count per key, so a sketch would save little.
    """
    keyed_requests = requests.dropna(subset=STOCK_KEY)
    return (
        keyed_requests.groupBy(*STOCK_KEY)
        .agg(F.count("*").alias("requests"))
        .withColumn("total_requests", F.lit(keyed_requests.count()).cast("bigint"))
        .where(F.col("requests") * share_denominator >= F.col("total_requests"))
    )


def compute_quantiles(
    df: DataFrame, key: str, value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` and the named discrete (non-interpolated) quantiles of ``value`` per key.

    Quantiles use a cumulative count over each key's distinct values, so they are exact at any
    magnitude. Spark's quantile sketch stores doubles, which would lose the cents of large amounts.
    """
    histogram = materialize(df.groupBy(key, value).count())
    totals = materialize(histogram.groupBy(key).agg(F.sum("count").alias("total")))
    ranked = Timeline.of(histogram.join(totals, key), [key], [value])
    cdf = F.expr("(ifnull(below, 0) + count) / total")
    quantiles = [
        F.min(F.when(cdf >= p, F.col(value))).alias(name)
        for name, p in probabilities.items()
    ]
    ranked = ranked.with_earlier(below=running_sum("count")).rows
    return ranked.groupBy(key).agg(F.max("total").alias("count"), *quantiles)
