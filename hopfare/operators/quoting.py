"""Price orders as the cost of the goods plus a delivery fee based on weight and distance to the store.

No orders are dropped. ``quote_status`` is the first of these that applies:

``invalid_quantity``  the quantity is null or not positive
``unknown_product``, ``unknown_user``, ``unknown_store``  the id isn't in its dimension table
``unreachable``       no route connects the customer's neighborhood to the store's
``missing_rate``      the product's price or weight, or the store's fee, is null
``ok``                the order has a price and becomes pending
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.functions.messages import amend_message
from hopfare.functions.money import base_price, delivery_fee, total_price
from hopfare.graph.distances import (
    HOPS,
    ROAD_LENGTH,
    CachedHops,
    Metric,
    compute_trip_distances,
)
from hopfare.graph.network import RoadNetwork
from hopfare.operators.enrich import (
    count_trips,
    join_dimensions,
    join_product,
    join_store,
    join_user,
)
from hopfare.operators.settlement import has_valid_quantity
from hopfare.operators.skew import with_join_hint, can_broadcast, hot_among, salted_join
from hopfare.runtime import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    rows_per_task,
)
from hopfare.states import PENDING

TRIP_KEY = ["store_neighborhood_id", "user_neighborhood_id"]


class Marketplace(NamedTuple):
    """The dimension tables and road network needed to quote an order."""

    users: DataFrame
    stores: DataFrame
    products: DataFrame
    network: RoadNetwork | CachedHops
    """The road network, or cached hop counts to all store neighborhoods (enough to quote by hops)."""

    def join_to(
        self, orders: DataFrame, *metrics: Metric, trips_of: DataFrame | None = None
    ) -> DataFrame:
        """Enrich orders with their customer, store and product, plus a distance for each given metric.

        ``trips_of`` is an optional superset of the orders that is cheaper to scan for trips.
        """
        joined = join_dimensions(orders, self.users, self.stores, self.products)
        if not metrics:
            return joined
        trips = count_trips(
            orders if trips_of is None else trips_of, self.users, self.stores
        )
        return join_distance(joined, trips, self.network, metrics)

    def join_to_bulky(self, orders: DataFrame, metric: Metric) -> DataFrame:
        """Join only the pricing inputs, for wide order rows that are expensive to shuffle.

        Customer, store and distance are resolved per (customer, store) pair and joined as one lookup table.
        """
        pairs = orders.groupBy("id_user", "id_store").agg(F.min("seq").alias("seq"))
        lookup_columns = ["_user", "_store", "user_known", "store_known", "weight_fee"]
        enriched_pairs = materialize(
            join_store(join_user(pairs, self.users), self.stores)
            .withColumnsRenamed({"id_user": "_user", "id_store": "_store"})
            .select("seq", *TRIP_KEY, *lookup_columns)
        )
        pair_distances = join_distance(
            enriched_pairs,
            _count_enriched_trips(enriched_pairs),
            self.network,
            [metric],
        )
        lookup = with_join_hint(
            *materialize_counted(pair_distances.select(*lookup_columns, metric))
        )
        joined = orders.join(
            lookup, F.expr("id_user <=> _user AND id_store <=> _store"), "left"
        )
        return join_product(joined.drop("_user", "_store"), self.products)


def _count_enriched_trips(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*TRIP_KEY).count().toDF("source", "id", "trips")


def is_priced() -> Column:
    return F.col("quote_status") == "ok"


def goods_value() -> Column:
    """Return the price of the goods. Requires the product columns."""
    return base_price(F.col("unit_price"), F.col("quantity"))


def compute_delivery_fee(distance_col: str) -> Column:
    """Return the delivery fee for the given distance column. Requires the product and store columns."""
    return delivery_fee(
        F.col("weight"), F.col("quantity"), F.col("weight_fee"), F.col(distance_col)
    )


def join_distance(
    orders: DataFrame,
    trips: DataFrame,
    network: RoadNetwork | CachedHops,
    metrics: Sequence[Metric] = (HOPS,),
) -> DataFrame:
    """Add one store-to-customer distance column per metric, null if there is no route.

    ``trips`` holds order counts by ``source`` and ``id``. Distances are computed only for those pairs, once
    each, and the counts identify the hot keys that need salting to spread their orders across tasks.
    """
    is_cached = isinstance(network, CachedHops)
    if is_cached and tuple(metrics) != (HOPS,):
        raise ValueError("A table of hops can't measure road lengths")
    if is_cached and can_broadcast(orders.sparkSession, network.count):
        hops = network.rows.select("source", "id", HOPS).toDF(*TRIP_KEY, HOPS)
        return orders.join(F.broadcast(hops), TRIP_KEY, "left")
    trips, trip_stats = materialize_with_metrics(
        trips, busiest=F.max("trips"), pairs=F.count("*")
    )
    pairs = trips.select("source", "id")
    if is_cached:
        distance_dfs = [
            network.rows.join(
                with_join_hint(pairs, trip_stats["pairs"]), pairs.columns, "left_semi"
            )
        ]
    else:
        distance_dfs = [
            compute_trip_distances(network, pairs, metric) for metric in metrics
        ]
    distances = reduce(
        lambda left, right: left.join(right, pairs.columns, "full"), distance_dfs
    )
    distances, row_count = materialize_counted(distances.toDF(*TRIP_KEY, *metrics))
    has_hot_keys = (trip_stats["busiest"] or 0) > rows_per_task(orders.sparkSession)
    hot_keys = hot_among(trips.toDF(*TRIP_KEY, "count")) if has_hot_keys else None
    return salted_join(orders, distances, TRIP_KEY, hot_keys, row_count)


def apply_tariff(orders: DataFrame, metric: Metric = HOPS) -> DataFrame:
    """Add ``quote_status`` and the price columns to orders joined to their dimensions and distance.

    The price columns and the distance are null unless the status is ``ok``.
    """
    status = (
        F.when(~has_valid_quantity(), "invalid_quantity")
        .when(~F.col("product_known"), "unknown_product")
        .when(~F.col("user_known"), "unknown_user")
        .when(~F.col("store_known"), "unknown_store")
        .when(F.isnull(metric), "unreachable")
        .when(
            F.isnull("unit_price") | F.isnull("weight") | F.isnull("weight_fee"),
            "missing_rate",
        )
        .otherwise("ok")
    )
    goods_price = goods_value()
    fee = compute_delivery_fee(metric)
    has_price = is_priced()
    amounts = {
        metric: F.col(metric),
        "base_price": goods_price,
        "delivery_fee": fee,
        "price": total_price(goods_price, fee),
    }
    return orders.withColumn("quote_status", status).withColumns(
        {name: F.when(has_price, amount) for name, amount in amounts.items()}
    )


def mark_pending(quotes: DataFrame) -> DataFrame:
    """Set the state of priced orders to pending, leaving other orders unchanged."""
    return quotes.withColumn(
        "state", F.when(is_priced(), PENDING).otherwise(F.col("state"))
    )


def price_orders(
    orders: DataFrame, market: Marketplace, metric: Metric = HOPS, bulky: bool = False
) -> DataFrame:
    """Price rows that have ``seq``, ``id_user``, ``id_store``, ``id_product`` and ``quantity``.

    ``orders`` is scanned twice, once to find the trips. Materialize it first if it is expensive to compute.
    Set ``bulky`` for wide rows, such as full messages, to shuffle less and omit names and neighborhoods.
    """
    join_inputs = market.join_to_bulky if bulky else market.join_to
    return apply_tariff(join_inputs(orders, metric), metric)


def price_enriched_orders(
    orders: DataFrame, network: RoadNetwork | CachedHops
) -> DataFrame:
    """Price materialized orders that already have their customer, store and product columns."""
    return apply_tariff(join_distance(orders, _count_enriched_trips(orders), network))


def quote(
    orders: DataFrame, market: Marketplace, metric: Metric = HOPS, bulky: bool = False
) -> DataFrame:
    """Price orders and set ``state`` to pending for those that get a price."""
    return mark_pending(price_orders(orders, market, metric, bulky))


def with_replies(priced: DataFrame) -> DataFrame:
    """Add a JSON ``reply`` to priced messages and flag malformed ones in ``quote_status``."""
    status = F.when(F.col("malformed"), "malformed").otherwise(F.col("quote_status"))
    reply = F.when(is_priced(), amend_message(F.col("body"), F.col("price"), PENDING))
    return priced.withColumns({"quote_status": status, "reply": reply})


def answer_messages(parsed: DataFrame, market: Marketplace) -> DataFrame:
    """Quote parsed messages and add the JSON ``reply`` to those that get a price."""
    return with_replies(quote(parsed, market, bulky=True))


def requote_orders(
    orders: DataFrame, old_market: Marketplace, new_market: Marketplace
) -> DataFrame:
    """Add each order's status, hops and price in both markets, as ``old_*`` and ``new_*``.

    ``difference`` is the new price minus the old. ``orders`` is scanned three times, so materialize it
    first if it is expensive to compute.
    """
    columns_by_suffix = {"status": "quote_status", "hops": HOPS, "price": "price"}
    comparison = orders
    for prefix, market in [("old", old_market), ("new", new_market)]:
        priced = apply_tariff(market.join_to(comparison, HOPS, trips_of=orders))
        prefixed_columns = [
            F.col(column).alias(f"{prefix}_{suffix}")
            for suffix, column in columns_by_suffix.items()
        ]
        comparison = priced.select(*comparison.columns, *prefixed_columns)
    return comparison.withColumn("difference", F.col("new_price") - F.col("old_price"))


def compare_tariffs(orders: DataFrame, market: Marketplace) -> DataFrame:
    """Return the orders that can be priced, with their prices by hop count and by road length."""
    return (
        apply_tariff(market.join_to(orders, HOPS, ROAD_LENGTH))
        .where(is_priced())
        .withColumnRenamed("price", "hop_price")
        .withColumn(
            "road_price",
            total_price(F.col("base_price"), compute_delivery_fee(ROAD_LENGTH)),
        )
        .withColumn("difference", F.col("road_price") - F.col("hop_price"))
    )
