"""Business and service-level reports."""

from pyspark.sql import DataFrame, SparkSession

from hopfare.functions.times import millis_between, utc_day
from hopfare.operators.baskets import get_basket_items, find_frequent_pairs
from hopfare.operators.estimates import (
    estimate_active_customers,
    find_hot_stock_keys,
    compute_quantiles,
)
from hopfare.operators.quoting import is_priced, price_orders
from hopfare.operators.sales import (
    compute_approval_rate_by_band,
    rank_best_sellers,
    summarize_customers,
    get_decided_quotes,
    build_revenue_rollup,
    build_weekly_funnel,
)
from hopfare.operators.settlement import settle_claims
from hopfare.operators.stock_reports import CLAIM_COLUMNS
from hopfare.operators.waiting import compute_hourly_backlog, compute_order_waits
from hopfare.plans.inputs import build_final_orders, marketplace
from hopfare.sources.tables import Tables


def store_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up goods revenue and delivery fees of fulfilled orders by store and day, by store, and overall."""
    tables = Tables(spark, source)
    market = marketplace(tables)
    claims = tables["order_decisions"].select(*CLAIM_COLUMNS, "id_user", "decided_at")
    return build_revenue_rollup(settle_claims(claims, tables["stock"]), market)


def top_products_per_store(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Return each store's top ``count`` products, ranked by units fulfilled."""
    tables = Tables(spark, source)
    settled = settle_claims(
        tables["order_decisions"].select(*CLAIM_COLUMNS), tables["stock"]
    )
    return rank_best_sellers(settled, count)


def order_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count requested, quoted, decided, approved, fulfilled and cancelled orders per store and week."""
    tables = Tables(spark, source)
    return build_weekly_funnel(
        build_final_orders(tables, "received_at"), tables["stores"]
    )


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each customer's order counts, spend, first and last order times, and most frequent store."""
    tables = Tables(spark, source)
    orders = build_final_orders(tables, "id_user", "price", "received_at")
    return summarize_customers(orders, tables["app_users"])


def approval_by_fee_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the approval rate, bucketed by the delivery fee's share of the quoted price."""
    tables = Tables(spark, source)
    return compute_approval_rate_by_band(
        get_decided_quotes(tables["order_decisions"], marketplace(tables))
    )


def products_ordered_together(
    spark: SparkSession, source: str, least_baskets: int = 5
) -> DataFrame:
    """Find product pairs frequently requested in one basket (customer, store and day), with their lift."""
    tables = Tables(spark, source)
    return find_frequent_pairs(
        get_basket_items(tables["order_requests"], tables["products"]), least_baskets
    )


def quote_queue_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Compute the hourly peak number of customers concurrently waiting for a quote."""
    tables = Tables(spark, source)
    return compute_hourly_backlog(
        compute_order_waits(tables["order_requests"], tables["quote_replies"])
    )


def approx_quote_latency(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 quote latency using a quantile sketch."""
    tables = Tables(spark, source)
    waits = compute_order_waits(tables["order_requests"], tables["quote_replies"])
    latencies = waits.where("answered_at IS NOT NULL").select(
        utc_day("received_at").alias("day"),
        millis_between("received_at", "answered_at").alias("ms"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return compute_quantiles(latencies, "day", "ms", quantiles).withColumnRenamed(
        "count", "answered"
    )


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each store's p50, p90 and p99 quoted price using a quantile sketch."""
    tables = Tables(spark, source)
    priced = price_orders(tables["order_requests"], marketplace(tables)).where(
        is_priced()
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return compute_quantiles(priced, "id_store", "price", quantiles).withColumnRenamed(
        "count", "quotes"
    )


def approx_active_customers(
    spark: SparkSession, source: str, days: int = 7
) -> DataFrame:
    """Estimate each store's distinct customers over a rolling window of days using cardinality sketches."""
    return estimate_active_customers(Tables(spark, source)["order_requests"], days)


def approx_hot_stock_keys(
    spark: SparkSession, source: str, one_in: int = 1000
) -> DataFrame:
    """Find the most requested (product, store) keys, where contention for stock is highest."""
    return find_hot_stock_keys(Tables(spark, source)["order_requests"], one_in)
