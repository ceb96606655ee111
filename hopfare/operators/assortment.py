"""Generate the initial stock for a new marketplace."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.runtime import rows_per_task, repartition_to_cores

PRODUCTS_PER_SHELF = 1_000


def build_full_assortment(
    stores: DataFrame, products: DataFrame, quantity: int
) -> DataFrame:
    """Return a stock row with the given quantity for every product at every store.

    The catalog is hashed into chunks of bounded size. Each store is joined to every chunk by its id
    before exploding, so output rows are generated in the task that writes them and never shuffled.
    """
    catalog_size = products.count()
    num_chunks = max(1, math.ceil(catalog_size / PRODUCTS_PER_SHELF))
    chunks = products.groupBy(
        F.pmod(F.hash("id"), F.lit(num_chunks)).alias("shelf")
    ).agg(F.collect_list("id").alias("products"))
    if catalog_size <= rows_per_task(products.sparkSession):
        chunks = F.broadcast(chunks)
    return (
        repartition_to_cores(stores.selectExpr("id AS id_store"))
        .withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1))))
        .join(chunks, "shelf")
        .selectExpr(
            "explode(products) AS id_product", "id_store", f"{quantity:d}L AS quantity"
        )
    )
