"""Join orders to the master tables.

All joins are left joins, and each ``*_known`` column flags whether the id matched. No join hints
are used: Spark broadcasts small tables automatically, and for larger ones AQE splits the skewed
partitions caused by hot stores or products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The entities that an order references, each through an ``id_<entity>`` column.
ORDER_ENTITIES = ("user", "store", "product")


def join_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    user_dim = users.selectExpr(
        "id AS id_user",
        "true AS user_known",
        "name AS user_name",
        "last_name AS user_last_name",
        "birth_date AS user_birth_date",
        "neighborhood_id AS user_neighborhood_id",
    )
    return orders.join(user_dim, "id_user", "left").fillna(False, "user_known")


def join_store(orders: DataFrame, stores: DataFrame) -> DataFrame:
    store_dim = stores.selectExpr(
        "id AS id_store",
        "true AS store_known",
        "name AS store_name",
        "neighborhood_id AS store_neighborhood_id",
        "weight_fee",
    )
    return orders.join(store_dim, "id_store", "left").fillna(False, "store_known")


def join_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    product_dim = products.selectExpr(
        "id AS id_product",
        "true AS product_known",
        "name AS product_name",
        "price AS unit_price",
        "weight",
    )
    return orders.join(product_dim, "id_product", "left").fillna(False, "product_known")


def join_neighborhood(df: DataFrame, neighborhoods: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_neighborhood_name`` for the id in ``<role>_neighborhood_id``."""
    join_key = f"{role}_neighborhood_id"
    neighborhood_dim = neighborhoods.selectExpr(
        f"id AS {join_key}", f"name AS {role}_neighborhood_name"
    )
    return df.join(neighborhood_dim, join_key, "left")


def join_dimensions(
    orders: DataFrame, users: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich orders with customer, store and product attributes."""
    return join_product(join_store(join_user(orders, users), stores), products)


def count_trips(orders: DataFrame, users: DataFrame, stores: DataFrame) -> DataFrame:
    """Count ``trips`` from each store neighborhood (``source``) to each customer neighborhood (``id``).

    Orders are pre-aggregated by customer and store to reduce the join input.
    """
    order_counts = orders.groupBy("id_user", "id_store").count()
    return (
        join_store(join_user(order_counts, users), stores)
        .selectExpr(
            "store_neighborhood_id AS source", "user_neighborhood_id AS id", "count"
        )
        .dropna()
        .groupBy("source", "id")
        .agg(F.sum("count").alias("trips"))
    )
