"""Road network topology: connected components, degrees, link density and bridges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.graph import kernels
from hopfare.graph.frontier import breadth_first_search
from hopfare.graph.links import filter_edges_by_vertices, canonicalize_links
from hopfare.graph.network import RoadNetwork
from hopfare.runtime import materialize, materialize_with_metrics, union_all

# Expected degree range of a neighborhood, and minimum ratio of links to neighborhoods in an area.
EXPECTED_DEGREE_RANGE = (2, 4)
MIN_LINKS_PER_NEIGHBORHOOD = 1.5


def count_by_neighborhood(df: DataFrame, count_col: str) -> DataFrame:
    """Count customers or stores per neighborhood ``id``. Neighborhoods with none are omitted."""
    return df.groupBy(F.col("neighborhood_id").alias("id")).agg(
        F.count("*").alias(count_col)
    )


def compute_degrees(neighborhoods: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Count each neighborhood's distinct neighbors and classify the degree against the expected range."""
    edges = canonicalize_links(neighbors).selectExpr("low_id AS src", "high_id AS dst")
    endpoints = filter_edges_by_vertices(edges, neighborhoods).selectExpr(
        "explode(array(src, dst)) AS id"
    )
    min_degree, max_degree = EXPECTED_DEGREE_RANGE
    degree = F.col("degree")
    band = (
        F.when(degree == 0, "isolated")
        .when(degree < min_degree, "low")
        .when(degree <= max_degree, "normal")
        .otherwise("high")
    )
    grouped_ids = endpoints.union(neighborhoods.select("id")).groupBy("id")
    return grouped_ids.agg((F.count("*") - 1).alias("degree")).withColumn("band", band)


def count_links_by_area(network: RoadNetwork) -> DataFrame:
    """Count each area's links and check the count against the expected minimum and possible maximum."""
    num_vertices = F.col("vertices")
    return (
        network.links.groupBy(F.col("area").alias("component"))
        .agg(
            F.expr("count_if(src = dst) AS vertices"),
            F.expr("count_if(src <> dst) AS links"),
        )
        .withColumn(
            "min_links",
            F.bround(num_vertices * MIN_LINKS_PER_NEIGHBORHOOD).cast("bigint"),
        )
        .withColumn("max_links", F.expr("vertices * (vertices - 1) div 2"))
        .withColumn("within_bounds", F.expr("links BETWEEN min_links AND max_links"))
    )


def compute_area_membership(network: RoadNetwork, stores: DataFrame) -> DataFrame:
    """Return each neighborhood's area, with that area's neighborhood and store counts."""
    area_totals = (
        network.places.join(count_by_neighborhood(stores, "stores"), "id", "left")
        .groupBy("area")
        .agg(
            F.expr("count(*) AS component_size"),
            F.expr("ifnull(sum(stores), 0) AS store_count"),
        )
    )
    return network.places.join(materialize(area_totals), "area").selectExpr(
        "id", "area AS component", "component_size", "store_count"
    )


def find_bridges(
    network: RoadNetwork, users: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find links whose removal would disconnect an area, and count the customers cut off from all stores.

    Every bridge belongs to every spanning tree, and a tree link is a bridge if no other link leaves the
    subtree below it. Each link's 128-bit fingerprint is assigned to both endpoints. XOR over a subtree
    cancels its internal links, leaving exactly the tree link's fingerprint if that link is a bridge
    (Pritchard and Thurimella, "Fast computation of small cuts via cycle space sampling", 2011).
    """
    sum_cols = ["places", "customers", "stores"]
    hash_cols = ["mark_a", "mark_b"]
    fingerprint = {name: F.xxhash64(F.lit(name), "src", "dst") for name in hash_cols}
    agg_exprs = {name: F.sum(name) for name in sum_cols} | {
        name: F.bit_xor(name) for name in hash_cols
    }
    attribute_dfs = [
        network.places.withColumn("places", F.lit(1)),
        _build_spanning_forest(network),
        count_by_neighborhood(users, "customers"),
        count_by_neighborhood(stores, "stores"),
        network.roads.withColumns(fingerprint).selectExpr(
            "explode(array(src, dst)) AS id", *hash_cols
        ),
    ]
    subtrees = _aggregate_subtrees(union_all(attribute_dfs), agg_exprs)

    area_totals = subtrees.where("id = area").selectExpr(
        "area", *[f"{n} AS area_{n}" for n in sum_cols]
    )
    child_is_src = F.col("id") == F.col("src")
    subtree_size = F.col("places")
    complement_size = F.col("area_places") - F.col("places")
    customers_cut_off = F.expr("""CASE WHEN area_stores = 0 THEN 0
                WHEN stores = 0 THEN customers
                WHEN stores = area_stores THEN area_customers - customers
                ELSE 0 END""")
    return (
        subtrees.where("parent IS NOT NULL")
        .withColumns(
            {"src": F.least("id", "parent"), "dst": F.greatest("id", "parent")}
        )
        .where(F.array(*hash_cols) == F.array(*fingerprint.values()))
        .join(area_totals, "area")
        .select(
            F.col("src").alias("low_id"),
            F.col("dst").alias("high_id"),
            F.when(child_is_src, subtree_size)
            .otherwise(complement_size)
            .alias("low_side"),
            F.when(child_is_src, complement_size)
            .otherwise(subtree_size)
            .alias("high_side"),
            customers_cut_off.alias("customers_cut_off"),
        )
    )


def _build_spanning_forest(network: RoadNetwork) -> DataFrame:
    """Return ``id, parent`` for a spanning tree of each area, rooted where ``id`` equals ``area``."""

    def build_with_joins(edges: DataFrame, roots: DataFrame) -> DataFrame:
        return union_all(breadth_first_search(edges, roots)).where("hops > 0")

    roots = network.places.where("id = area").toDF("source", "area")
    schema = "id string, parent string"
    return network.solve(
        roots, schema, kernels.spanning_tree, build_with_joins, split=False
    )


def _aggregate_subtrees(attributes: DataFrame, agg_exprs: dict) -> DataFrame:
    """Aggregate neighborhood attributes over each neighborhood's subtree using pointer jumping.

    A row that covers ``n`` levels propagates its totals to the ancestor ``n`` levels up, which then
    covers ``2n``. The number of iterations is therefore logarithmic in the tree depth.
    """
    value_aggs = [
        F.coalesce(agg, F.lit(0)).alias(name) for name, agg in agg_exprs.items()
    ]
    tree_aggs = [F.max(name).alias(name) for name in ("area", "parent", "ancestor")]
    attributes = attributes.withColumn("ancestor", F.col("parent"))
    while True:
        totals = (
            attributes.groupBy("id")
            .agg(*tree_aggs, *value_aggs)
            .where("area IS NOT NULL")
        )
        totals, metrics = materialize_with_metrics(totals, climbing=F.count("ancestor"))
        if not metrics["climbing"]:
            return totals
        active = totals.where("ancestor IS NOT NULL")
        next_ancestors = active.selectExpr("id AS ancestor", "ancestor AS further")
        attributes = union_all(
            [
                totals.drop("ancestor"),
                active.selectExpr("ancestor AS id", *agg_exprs),
                active.join(next_ancestors, "ancestor").selectExpr(
                    "id", "further AS ancestor"
                ),
            ]
        )
