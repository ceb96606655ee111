"""Measure how well stores cover customers and find the best sites for new stores.

None of these functions builds an all-pairs distance table. Searches terminate as early as possible,
and their results are pre-aggregated before the shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopfare.graph import kernels
from hopfare.graph.frontier import (
    breadth_first_search,
    iter_bfs_levels,
    relax_edges,
    step,
)
from hopfare.graph.links import symmetrize_edges
from hopfare.graph.network import RoadNetwork
from hopfare.graph.structure import count_by_neighborhood
from hopfare.operators.skew import first_per_key, top_per_key
from hopfare.runtime import LoopScratch, materialize, union_all

# HyperLogLog sketches with 2^13 registers estimate distinct counts with a standard error of about 1%.
SKETCH_BITS = 13


def find_nearest_seeds(network: RoadNetwork, seeds: DataFrame, k: int) -> DataFrame:
    """Find each neighborhood's ``k`` nearest seeds by hop count, breaking ties by the smaller label.

    ``seeds`` has a neighborhood id as ``source`` and a unique ``label``. Returns ``id``, ``place`` (the
    rank), ``label`` and ``distance``. A single multi-source search keeps the cost linear in the edge count.
    """

    def by_joins(edges: DataFrame, located_seeds: DataFrame) -> DataFrame:
        start_vertices = located_seeds.selectExpr("label AS source", "source AS id")
        distances = relax_edges(
            edges.withColumn("length", F.lit(1)), start_vertices, keep=k
        )
        return distances.withColumnRenamed("source", "label")

    candidates = top_per_key(seeds, ["source"], ["label"], k).select("source", "label")
    return network.solve(
        network.locate(candidates, "source"),
        "id string, place int, label string, distance int",
        in_memory=partial(kernels.nearest_labels, keep=k),
        by_joins=by_joins,
        split=False,
    )


def find_nearest_stores(network: RoadNetwork, stores: DataFrame, k: int) -> DataFrame:
    """Find each neighborhood's ``k`` nearest stores, breaking ties by the smaller store id."""
    seeds = stores.selectExpr("neighborhood_id AS source", "id AS label")
    return find_nearest_seeds(network, seeds, k).toDF(
        "neighborhood_id", "place", "id_store", "hops"
    )


def _summarize_customer_locations(
    network: RoadNetwork, users: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each neighborhood's ``customers`` count and hops to the ``nearest`` store (null if none)."""
    nearest = find_nearest_stores(network, stores, 1).selectExpr(
        "neighborhood_id AS id", "hops AS nearest"
    )
    customer_counts = count_by_neighborhood(users, "customers")
    return materialize(
        network.places.join(customer_counts, "id", "left").join(nearest, "id", "left")
    )


def compute_catchments(
    network: RoadNetwork, users: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count customers per store and distance: at that distance, cumulatively, and with no closer store."""
    customer_locations = _summarize_customer_locations(network, users, stores).where(
        "customers > 0"
    )

    def by_joins(edges: DataFrame, sources: DataFrame) -> DataFrame:
        nearest_for = F.expr("sum(if(hops = nearest, customers, 0)) AS nearest_for")
        reached = union_all(breadth_first_search(edges, sources)).join(
            customer_locations, "id"
        )
        return reached.groupBy("source", "hops").agg(
            F.sum("customers").alias("customers"), nearest_for
        )

    sites = stores.selectExpr("id AS id_store", "neighborhood_id AS source")
    sources = network.locate(
        sites.selectExpr("source", "int(NULL) AS radius").distinct(), "source"
    )
    schema = "source string, hops int, customers bigint, nearest_for bigint"
    rings = network.solve(
        sources, schema, kernels.customer_rings, by_joins, values=customer_locations
    )
    running_total = F.sum("customers").over(
        Window.partitionBy("source").orderBy("hops")
    )
    return sites.join(
        materialize(rings.withColumn("customers_within", running_total)), "source"
    ).select("id_store", "hops", "customers", "customers_within", "nearest_for")


def find_best_store_sites(
    network: RoadNetwork, users: DataFrame, stores: DataFrame
) -> DataFrame:
    """For each area with customers, find the new store site that minimizes their total hops to a store.

    A site only benefits a customer if it is closer than their nearest store, which bounds the search
    radius from each customer location. In an area without a store, the current distance defaults to the
    number of neighborhoods in the area, which exceeds the distance to any real site.
    """
    locations = _summarize_customer_locations(network, users, stores)
    area_stats = materialize(
        locations.groupBy("area")
        .agg(
            F.count("*").alias("beyond_reach"),
            F.sum("customers").alias("area_customers"),
            F.expr("sum(customers * nearest) AS hops_before"),
        )
        .where("area_customers > 0")
    )
    customer_locations = (
        locations.join(area_stats, "area")
        .selectExpr(
            "area",
            "id AS source",
            "customers",
            "nvl(nearest, beyond_reach) - 1 AS radius",
        )
        .where("customers > 0 AND radius >= 0")
    )

    def by_joins(edges: DataFrame, sources: DataFrame) -> DataFrame:
        hops_saved = F.expr("sum(customers * (radius + 1 - hops)) AS saved")
        return union_all(
            materialize(level.join(sources, "source").groupBy("id").agg(hops_saved))
            for level in iter_bfs_levels(edges, sources)
        )

    savings = network.solve(
        customer_locations, "id string, saved bigint", kernels.site_savings, by_joins
    )
    candidates = (
        union_all([savings, locations.selectExpr("id", "area", "0L AS saved")])
        .groupBy("id")
        .agg(F.max("area").alias("area"), F.sum("saved").alias("saved"))
    )
    best_sites = first_per_key(candidates, ["area"], [F.desc("saved"), "id"])
    return best_sites.join(area_stats, "area").selectExpr(
        "area AS component",
        "area_customers AS customers",
        "hops_before",
        "id AS site",
        "nvl(hops_before, area_customers * beyond_reach) - saved AS hops_after",
    )


def estimate_customer_reach(
    network: RoadNetwork, users: DataFrame, radius: int
) -> DataFrame:
    """Estimate the number of customers within 1 to ``radius`` hops of every neighborhood.

    Every neighborhood merges its neighbors' HyperLogLog sketches once per hop (Boldi, Rosa and Vigna,
    "HyperANF", 2011), so the cost is linear in the edge count regardless of how many customers are in range.
    """
    vertices = network.places.select("id")
    edges = symmetrize_edges(network.roads)
    customers = users.selectExpr("neighborhood_id AS id", "xxhash64(id) AS customer")
    next_sketches = customers.groupBy("id").agg(
        F.hll_sketch_agg("customer", SKETCH_BITS).alias("sketch")
    )
    next_sketches = next_sketches.join(vertices, "id", "left_semi")
    estimates = [vertices.selectExpr("id", "0 AS hops", "0L AS size")]
    scratch = LoopScratch(users.sparkSession)
    for hops in range(radius + 1):
        with scratch.next_pass():
            sketches = materialize(next_sketches)
        cardinality = F.hll_sketch_estimate("sketch").alias("size")
        estimates.append(
            materialize(sketches.select("id", F.lit(hops).alias("hops"), cardinality))
        )
        propagated = sketches.union(step(sketches, edges).select("id", "sketch"))
        next_sketches = propagated.groupBy("id").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    return (
        union_all(estimates)
        .withColumn("radius", F.expr(f"explode(sequence(greatest(hops, 1), {radius}))"))
        .groupBy("id", "radius")
        .agg(F.max("size").alias("customers"))
    )
