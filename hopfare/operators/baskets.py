"""Market basket analysis: find products that are frequently requested together.

Counting pairs requires enumerating co-occurrences, so this module generates as few as possible and
never shuffles them. Products below the minimum support are pruned first. The largest baskets are never
exploded. Identical baskets are exploded once, and their pairs are pre-aggregated in the same task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.functions.times import utc_day
from hopfare.operators.settlement import has_valid_quantity
from hopfare.runtime import materialize, materialize_counted, rows_per_task

BASKET_KEY = ["id_user", "id_store", "day"]


def get_basket_items(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct catalog products requested per customer, store and UTC day."""
    return (
        requests.where(has_valid_quantity())
        .dropna(subset=["id_user", "id_store"])
        .select(
            "id_user", "id_store", utc_day("received_at").alias("day"), "id_product"
        )
        .distinct()
        .join(products.selectExpr("id AS id_product"), "id_product")
    )


def find_frequent_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_support`` baskets, with their lift.

    A frequent pair must occur at least once outside the ``min_support - 1`` largest baskets. Those are
    therefore excluded from candidate generation and only used afterwards to complete the pair counts.
    """
    items = materialize(items)
    basket_sizes, num_baskets = materialize_counted(items.groupBy(*BASKET_KEY).count())
    largest_baskets = basket_sizes.orderBy(F.desc("count"), *BASKET_KEY).limit(
        min_support - 1
    )
    largest_baskets = largest_baskets.select(
        *BASKET_KEY, F.to_json(F.struct(*BASKET_KEY)).alias("large")
    )
    items = items.join(F.broadcast(largest_baskets), BASKET_KEY, "left")
    frequent_products, num_products = materialize_counted(
        items.groupBy("id_product", "large")
        .count()
        .groupBy("id_product")
        .agg(F.sum("count").alias("baskets"), F.collect_list("large").alias("large"))
        .where(F.col("baskets") >= min_support)
    )
    candidate_items = items.where("large IS NULL").join(
        frequent_products, "id_product", "left_semi"
    )
    lift = f"double(baskets_both) * {num_baskets} / (double(baskets_a) * baskets_b) AS lift"
    return (
        _count_cooccurrences(candidate_items, num_products)
        .join(frequent_products.toDF("product_a", "baskets_a", "large_a"), "product_a")
        .join(frequent_products.toDF("product_b", "baskets_b", "large_b"), "product_b")
        .withColumn(
            "baskets_both", F.expr("shared + size(array_intersect(large_a, large_b))")
        )
        .where(F.col("baskets_both") >= min_support)
        .selectExpr(
            "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift
        )
    )


def _count_cooccurrences(items: DataFrame, num_products: int) -> DataFrame:
    """Count co-occurrences per pair of product buckets, so that large baskets are split across tasks.

    Products are hashed into buckets small enough that any two yield at most one task's worth of pairs.
    """
    num_buckets = max(
        1, math.ceil(num_products / math.isqrt(rows_per_task(items.sparkSession)))
    )
    bucket = F.pmod(F.hash("id_product"), F.lit(num_buckets)).alias("shelf")
    chunks = items.groupBy(*BASKET_KEY, bucket).agg(
        F.sort_array(F.collect_set("id_product")).alias("some")
    )
    if num_buckets == 1:
        chunk_pairs = chunks.where("size(some) > 1").withColumn("others", F.col("some"))
    else:
        chunks = materialize(chunks.drop("shelf"))
        chunk_pairs = chunks.join(
            chunks.withColumnRenamed("some", "others"), BASKET_KEY
        )
    return (
        chunk_pairs.groupBy("some", "others")
        .count()
        .selectExpr("explode(some) AS product_a", "others", "count")
        .selectExpr(
            "product_a",
            "explode(filter(others, b -> b > product_a)) AS product_b",
            "count",
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("shared"))
    )
