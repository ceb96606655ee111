"""Sales reports by store, product and customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.money import sum_money, total_price
from hopfare.functions.times import utc_day, utc_week
from hopfare.operators.lifecycle import deduplicate_decisions, is_valid_decision
from hopfare.operators.quoting import Marketplace, is_priced, price_orders
from hopfare.operators.settlement import is_approved, is_cancelled, is_fulfilled
from hopfare.operators.skew import top_per_key
from hopfare.runtime import materialize, union_all


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def build_revenue_rollup(settled: DataFrame, market: Marketplace) -> DataFrame:
    """Aggregate revenue from fulfilled orders by store and day, by store, and overall."""
    sales = settled.where(is_fulfilled()).select(
        "seq",
        "id_user",
        "id_store",
        "id_product",
        "quantity",
        utc_day("decided_at").alias("day"),
    )
    order_metrics = price_orders(materialize(sales), market).select(
        "id_store",
        "day",
        F.lit(1).alias("fulfilled_orders"),
        F.col("quantity").alias("units"),
        (~is_priced()).cast("int").alias("unpriced_orders"),
        F.col("base_price").alias("goods_revenue"),
        F.col("delivery_fee").alias("delivery_revenue"),
    )
    aggregates = [
        _sum_or_zero(name) for name in ("fulfilled_orders", "units", "unpriced_orders")
    ]
    aggregates += [
        sum_money(name).alias(name) for name in ("goods_revenue", "delivery_revenue")
    ]
    daily_totals = materialize(
        order_metrics.groupBy("id_store", "day").agg(*aggregates)
    )
    # Avoid ROLLUP, which omits the grand total row when there are no sales.
    levels = {
        "store_day": daily_totals,
        "store": daily_totals.groupBy("id_store").agg(*aggregates),
        "all": daily_totals.agg(*aggregates),
    }
    rollup = union_all(
        df.selectExpr(f"'{name}' AS level", "*") for name, df in levels.items()
    )
    revenue = total_price(F.col("goods_revenue"), F.col("delivery_revenue"))
    return rollup.withColumn("revenue", revenue)


def rank_best_sellers(settled: DataFrame, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` products by fulfilled units, with their share of the store's units."""
    product_sales = materialize(
        settled.where(is_fulfilled())
        .groupBy("id_store", "id_product")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("fulfilled_orders"))
    )
    store_units = product_sales.groupBy("id_store").agg(
        F.sum("units").alias("store_units")
    )
    return (
        top_per_key(product_sales, ["id_store"], [F.desc("units"), "id_product"], top_n)
        .join(store_units, "id_store")
        .withColumn("unit_share", F.col("units") / F.col("store_units"))
        .select(
            "id_store", "place", "id_product", "units", "fulfilled_orders", "unit_share"
        )
    )


def build_weekly_funnel(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Count the final orders that reached each funnel stage, by store and week."""
    outcome = F.col("outcome")
    stages = {
        "requested": F.lit(True),
        "quoted": ~outcome.isin("not_quoted"),
        "decided": ~outcome.isin("not_quoted", "undecided"),
        "approved": ~outcome.isin("not_quoted", "undecided", "declined"),
        "fulfilled": is_fulfilled(),
        "cancelled": is_cancelled(),
    }
    return (
        orders.groupBy("id_store", utc_week("received_at").alias("week"))
        .agg(
            *[F.count_if(condition).alias(stage) for stage, condition in stages.items()]
        )
        .join(stores.selectExpr("id AS id_store"), "id_store")
        .withColumn("conversion", F.col("fulfilled") / F.col("requested"))
    )


def summarize_customers(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate final orders for every customer, including the store that fulfilled the most of them."""
    counts = {
        "requested": F.count("*"),
        "declined": F.count_if(F.col("outcome") == "declined"),
        "cancelled": F.count_if(is_cancelled()),
        "fulfilled": F.count_if(is_fulfilled()),
    }
    user_store_totals = orders.groupBy("id_user", "id_store").agg(
        *[count.alias(name) for name, count in counts.items()],
        sum_money(F.when(is_fulfilled(), F.col("price"))).alias("spent"),
        F.min("received_at").alias("first_order_at"),
        F.max("received_at").alias("last_order_at"),
    )
    return (
        union_all(
            [user_store_totals, users.selectExpr("id AS id_user", "true AS listed")]
        )
        .groupBy("id_user")
        .agg(
            *map(_sum_or_zero, counts),
            sum_money("spent").alias("spent"),
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            F.expr(
                "min(if(fulfilled > 0, (-fulfilled, id_store), NULL)).id_store AS usual_store"
            ),
            F.bool_or("listed").alias("listed"),
        )
        .where("listed")
        .drop("listed")
    )


def get_decided_quotes(decisions: DataFrame, market: Marketplace) -> DataFrame:
    """Return each order's first decision with its quote, excluding orders that can't be priced."""
    priced = price_orders(decisions.where(is_valid_decision()), market)
    return deduplicate_decisions(priced).where(is_priced())


def compute_approval_rate_by_band(quotes: DataFrame) -> DataFrame:
    """Compute the approval rate of decided quotes by the delivery fee's share of the price, in 10% bands."""
    return (
        quotes.where("unit_price > 0 AND delivery_fee >= 0")
        .groupBy(F.expr("int(10 * delivery_fee div price) AS band"))
        .agg(
            F.count("*").alias("decisions"), F.count_if(is_approved()).alias("approved")
        )
        .withColumn("approval_rate", F.col("approved") / F.col("decisions"))
    )
