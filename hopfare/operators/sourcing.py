"""Find alternative stores for an order: cheaper offers, and fallback stores after a stockout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.functions.money import delivery_fee, total_price
from hopfare.graph.suppliers import NEED, find_best_suppliers
from hopfare.operators.enrich import join_product, join_store, join_user
from hopfare.operators.quoting import Marketplace, goods_value, price_orders
from hopfare.operators.settlement import (
    compute_closing_stock,
    has_valid_quantity,
    settle_claims,
    select_stock_on_hand,
    is_cancelled,
)
from hopfare.runtime import run_concurrently, materialize
from hopfare.schemas import STOCK_KEY, WEIGHT_FEE

_FEE_STEPS_PER_UNIT = 10**WEIGHT_FEE.scale
_OFFER_COLUMNS = ["store_neighborhood_id AS id", *STOCK_KEY, "on_hand", "rate"]


def find_cheapest_offers(
    orders: DataFrame, stock: DataFrame, market: Marketplace
) -> DataFrame:
    """Return the cheapest store and the ``saving`` for each order that a store can price and supply.

    Product prices are the same in every store, so stores are ranked by fee times hops. The fee is
    multiplied by the sign of the weight: a negative weight reverses the ranking and zero ties all stores.
    """
    rate = F.signum("weight").cast("int") * (
        F.col("weight_fee") * _FEE_STEPS_PER_UNIT
    ).cast("int")
    offers = (
        join_product(
            join_store(select_stock_on_hand(stock), market.stores), market.products
        )
        .dropna(subset=["unit_price", "weight", "weight_fee"])
        .withColumn("rate", rate)
        .selectExpr(*_OFFER_COLUMNS)
    )
    orders = orders.where(has_valid_quantity() & F.isnotnull("id_product"))
    demand = join_user(orders, market.users).withColumnRenamed(
        "user_neighborhood_id", "source"
    )
    best_suppliers, priced_orders = run_concurrently(
        orders.sparkSession,
        lambda: find_best_suppliers(market.network, demand, offers),
        lambda: price_orders(orders, market),
    )

    signed_fee = (F.col("rate").cast("decimal(10,0)") / _FEE_STEPS_PER_UNIT).cast(
        WEIGHT_FEE
    )
    fee = delivery_fee(
        F.abs("weight"), F.col("quantity"), signed_fee, F.col("supplier_hops")
    )
    return (
        priced_orders.withColumnRenamed("user_neighborhood_id", "source")
        .join(best_suppliers, NEED)
        .withColumn("best_price", total_price(goods_value(), fee))
        .selectExpr(
            "seq",
            "offers",
            "supplier AS best_store",
            "best_price",
            "price - best_price AS saving",
        )
    )


def reroute_cancelled(
    decisions: DataFrame, stock: DataFrame, market: Marketplace
) -> DataFrame:
    """Return the nearest store with enough closing stock for each cancelled order.

    The original store never qualifies: its stock was already insufficient, and stock only decreases.
    """
    claims = decisions.select("seq", "id", "id_user", *STOCK_KEY, "quantity", "state")
    settled = materialize(settle_claims(claims, stock))
    remaining_stock = join_store(
        select_stock_on_hand(compute_closing_stock(stock, settled)), market.stores
    )
    offers = remaining_stock.withColumn("rate", F.lit(1)).selectExpr(*_OFFER_COLUMNS)
    cancelled = join_user(settled.where(is_cancelled()), market.users)
    cancelled = cancelled.withColumnRenamed("user_neighborhood_id", "source")
    return cancelled.join(
        find_best_suppliers(market.network, cancelled, offers), NEED, "left"
    ).selectExpr(
        "seq",
        "id",
        "ifnull(offers, 0) AS candidates",
        "supplier AS alt_store",
        "supplier_hops AS alt_hops",
    )
