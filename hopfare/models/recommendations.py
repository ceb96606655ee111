"""Recommend products that a customer hasn't requested yet.

Customers reorder from a few stores, and each store sells a small part of the catalog. A product's score
is therefore the customer's affinity for each store times the product's share of that store's demand. A
small global popularity term ranks the products that have no demand at any of the customer's stores.

The top products are computed exactly, without scoring the full catalog for every customer. Candidate
customer-product pairs are counted up front to choose the number of partitions. Each store's products
are shuffled to its customers as arrays, which are exploded only in the task that ranks them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.operators.skew import num_tasks_for_rows, top_per_key
from hopfare.operators.timeline import Timeline, running_sum
from hopfare.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    union_all,
)

# Popularity term for the top-ranked product; the product at rank n gets this value divided by n.
POPULARITY_SCORE = 0.02

PRODUCTS_PER_SHELF = 256


def recommend(history: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` unseen products by ``place``, or all if fewer remain.

    ``history`` must have one row per distinct requested ``id_user, id_store, id_product``.
    """
    spark = history.sparkSession
    seen = history.select("id_user", "id_product").distinct()
    user_store_counts, demand, popularity = run_concurrently(
        spark,
        lambda: materialize(history.groupBy("id_user", "id_store").count()),
        lambda: materialize(history.groupBy("id_store", "id_product").count()),
        lambda: materialize(rank_products_by_popularity(seen, products)),
    )
    num_pairs = F.expr(f"sum(customers * (products + {count}) + 2 * total)")
    stores, metrics = materialize_with_metrics(
        _compute_store_stats(user_store_counts, demand),
        tasks=num_tasks_for_rows(spark, num_pairs),
    )
    tasks = max(metrics["tasks"] or 0, spark.sparkContext.defaultParallelism)
    store_candidates = _join_chunks_to_customers(
        _chunk_demand_shares(demand, stores, popularity),
        user_store_counts,
        stores,
        tasks,
    )
    # The top (seen + count) products include count unseen ones; the rest can't win on popularity alone.
    popular_candidates = (
        seen.groupBy("id_user")
        .count()
        .selectExpr("id_user", f"explode(sequence(1, count + {count})) AS rank")
        .join(popularity, "rank")
        .selectExpr(
            "id_user",
            "0D AS weight",
            "array(struct(id_product, rank, 0D AS share)) AS shelf",
        )
    )
    seen_markers = seen.selectExpr(
        "id_user",
        "true AS seen",
        "array(struct(id_product, 0L AS rank, 0D AS share)) AS shelf",
    )
    scores = (
        union_all([store_candidates, popular_candidates, seen_markers])
        .repartition(tasks, "id_user")
        .selectExpr("id_user", "weight", "seen", "inline(shelf)")
        .groupBy("id_user", "id_product")
        .agg(
            # Fixed-point sums are order-independent, so ties rank deterministically across reruns.
            F.expr("sum(bigint(weight * share * 1e9)) / 1e9 AS score"),
            F.max("rank").alias("rank"),
            F.bool_or("seen").alias("seen"),
        )
        .where("seen IS NULL")
        .selectExpr(
            "id_user", "id_product", f"score + {POPULARITY_SCORE}D / rank AS score"
        )
    )
    top_products = top_per_key(
        scores, ["id_user"], [F.desc("score"), "id_product"], count
    )
    return top_products.select("id_user", "place", "id_product")


def _compute_store_stats(user_store_counts: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each store's ``customers``, ``products``, ``total`` demand and required ``tasks``."""
    agg_exprs = [
        "count(customer) AS customers",
        "count(count) AS products",
        "sum(count) AS total",
    ]
    return (
        union_all(
            [user_store_counts.selectExpr("id_store", "true AS customer"), demand]
        )
        .groupBy("id_store")
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "tasks",
            num_tasks_for_rows(
                user_store_counts.sparkSession, F.col("customers") * F.col("products")
            ),
        )
    )


def _chunk_demand_shares(
    demand: DataFrame, stores: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Collect each store's products, with ``rank`` and ``share``, into bounded ``shelf`` arrays."""
    chunk_id = F.expr(
        f"pmod(xxhash64(id_product), ceil(products / {PRODUCTS_PER_SHELF})) AS number"
    )
    return (
        demand.join(stores, "id_store")
        .join(popularity, "id_product")
        .groupBy("id_store", "tasks", chunk_id)
        .agg(
            F.expr(
                "collect_list(struct(id_product, rank, count / total AS share)) AS shelf"
            )
        )
    )


def _join_chunks_to_customers(
    chunks: DataFrame, user_store_counts: DataFrame, stores: DataFrame, tasks: int
) -> DataFrame:
    """Join each customer to their stores' product chunks, with their store affinity as ``weight``.

    AQE sees only the small inputs of this join and misses the skew, so hot stores are salted here.
    """
    join_keys = ["id_store", "salt"]
    salted_users = user_store_counts.join(stores, "id_store").withColumn(
        "salt", F.pmod(F.xxhash64("id_user"), "tasks")
    )
    replicated_chunks = chunks.withColumn(
        "salt", F.expr("explode(sequence(0L, tasks - 1))")
    )
    return (
        salted_users.repartition(tasks, *join_keys)
        .join(replicated_chunks.repartition(tasks, *join_keys).hint("merge"), join_keys)
        .selectExpr("id_user", "sqrt(count) AS weight", "shelf")
    )


def rank_products_by_popularity(seen: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``rank`` by customer count, breaking ties by ascending id."""
    product_ids = seen.select("id_product").union(products.select("id"))
    counts = product_ids.groupBy("id_product").agg((-F.count("*")).alias("fewest"))
    timeline = Timeline.of(
        counts.withColumn("chart", F.lit(0)), ["chart"], ["fewest", "id_product"]
    )
    ranked = timeline.with_earlier(better=running_sum(F.lit(1))).rows
    return ranked.selectExpr("id_product", "ifnull(better, 0) + 1 AS rank")


def hit_rate(
    recommendations: DataFrame, history: DataFrame, later: DataFrame
) -> DataFrame:
    """Return one row with the hit rate among existing customers who later requested a new product."""
    keys = ["id_user", "id_product"]
    dfs_by_flag = {"earlier": history, "later": later, "offered": recommendations}
    return (
        union_all(
            df.selectExpr(*keys, f"true AS {flag}") for flag, df in dfs_by_flag.items()
        )
        .groupBy(*keys)
        .agg(*[(F.count(flag) > 0).alias(flag) for flag in dfs_by_flag])
        .groupBy("id_user")
        .agg(
            F.expr("bool_or(earlier) AND bool_or(later AND NOT earlier) AS testable"),
            F.expr("bool_or(later AND offered) AS hit"),
        )
        .where("testable")
        .selectExpr(
            "count(*) AS customers",
            "count_if(hit) AS hits",
            "avg(int(hit)) AS hit_rate",
        )
    )
