"""Partition the road graph into connected delivery zones with balanced order volume and few cut edges.

Each neighborhood starts as its own zone. In every iteration, each zone selects the adjacent zone with
the highest affinity, favoring low weight and many shared links. Mutual selections merge, and absorb
other zones that selected the heavier of the two while capacity remains. Zones only merge along links,
so they stay connected. Iteration continues on the contracted graph until no merge is beneficial.

The result is sensitive to near-ties in early iterations, so several trials with slightly perturbed
affinities run together in the same DataFrames, and the lowest-cost trial is selected for each town.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopfare.graph.links import symmetrize_edges
from hopfare.graph.network import RoadNetwork
from hopfare.operators.enrich import join_user
from hopfare.operators.skew import with_join_hint, first_per_key
from hopfare.runtime import LoopScratch, materialize, materialize_counted

NUM_TRIALS = 5

# Cost of one link between zones, in units of squared relative deviation from the target volume.
LINK_COST = 0.01

# Towns with at least this many neighborhoods target two or more zones.
MIN_TOWN_SIZE_TO_SPLIT = 8

# Target weight of a zone. Weights are integers so that sums don't depend on aggregation order.
_TARGET_ZONE_WEIGHT = 1_000_000
_ZONE_WEIGHT_SOFT_LIMIT = 1.2 * _TARGET_ZONE_WEIGHT


def plan_zones(
    network: RoadNetwork, users: DataFrame, orders: DataFrame, zone_size: int
) -> DataFrame:
    """Assign each neighborhood to a zone, with about one per ``zone_size`` neighborhoods in large towns.

    Returns each neighborhood's ``town`` and ``zone`` (each identified by its smallest neighborhood id),
    its customers' ``orders``, its ``border_links`` into other zones, and the zone's totals.
    """
    order_counts = (
        join_user(orders.groupBy("id_user").count(), users)
        .groupBy(F.col("user_neighborhood_id").alias("id"))
        .agg(F.sum("count").alias("orders"))
    )
    volumes = materialize(network.places.join(order_counts, "id", "left").fillna(0))
    edges = symmetrize_edges(network.roads).select("area", "src", "dst")
    assignments = materialize(
        _select_best_trials(
            *_grow_zones(materialize(_compute_weights(volumes, zone_size)), edges)
        )
    )

    border_counts = (
        edges.join(assignments.toDF("src", "here"), "src")
        .join(assignments.toDF("dst", "there"), "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(F.expr("count_if(here <> there) AS border_links"))
    )
    neighborhoods = materialize(
        assignments.join(volumes, "id").join(border_counts, "id", "left").fillna(0)
    )
    zone_totals = neighborhoods.groupBy("zone").agg(
        F.min("id").alias("name"),
        F.count("*").alias("zone_neighborhoods"),
        F.sum("orders").alias("zone_orders"),
    )
    metric_cols = ["orders", "border_links", "zone_neighborhoods", "zone_orders"]
    return neighborhoods.join(materialize(zone_totals), "zone").selectExpr(
        "id", "area AS town", "name AS zone", *metric_cols
    )


def _compute_weights(volumes: DataFrame, zone_size: int) -> DataFrame:
    """Weight neighborhoods by order volume, plus a small constant so low-volume towns split by size."""
    volume = F.col("orders") * 100 + 1
    town_size = F.count("*")
    num_zones = F.greatest(
        F.ceil(town_size / zone_size), F.when(town_size >= MIN_TOWN_SIZE_TO_SPLIT, 2)
    )
    scales = materialize(
        volumes.groupBy("area").agg(
            (num_zones * _TARGET_ZONE_WEIGHT / F.sum(volume)).alias("scale")
        )
    )
    weight = F.ceil(volume * F.col("scale")).alias("weight")
    return volumes.join(scales, "area").select("area", "id", weight)


def _grow_zones(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return, per trial, each vertex's ``zone`` and the ``links`` count from zone ``src`` to ``dst``."""
    trial = F.explode(F.sequence(F.lit(1), F.lit(NUM_TRIALS))).alias("trial")
    assignments = vertices.select("*", trial, F.col("id").alias("zone"))
    zone_edges = edges.select("*", trial, F.lit(1).cast("long").alias("links"))
    for endpoint in ("src", "dst"):
        zone_edges = zone_edges.join(
            vertices.selectExpr(f"id AS {endpoint}", f"weight AS {endpoint}_weight"),
            endpoint,
        )
    scratch = LoopScratch(vertices.sparkSession)
    while True:
        with scratch.next_pass():
            zone_edges = materialize(zone_edges)
        merges, num_merges = materialize_counted(_select_merges(zone_edges))
        if not num_merges:
            return materialize(assignments), zone_edges
        assignments = _relabel_zones(
            assignments, "zone", with_join_hint(merges, num_merges)
        ).drop("merged_weight")
        for endpoint in ("src", "dst"):
            weight = F.coalesce("merged_weight", f"{endpoint}_weight")
            relabeled = _relabel_zones(
                zone_edges, endpoint, with_join_hint(merges, num_merges)
            )
            zone_edges = relabeled.withColumn(f"{endpoint}_weight", weight).drop(
                "merged_weight"
            )
        grouped_edges = zone_edges.where("src <> dst").groupBy(
            *zone_edges.drop("links").columns
        )
        zone_edges = grouped_edges.agg(F.sum("links").alias("links"))


def _relabel_zones(df: DataFrame, zone_col: str, merges: DataFrame) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("src", zone_col), ["trial", zone_col], "left"
    )
    return joined.withColumn(zone_col, F.coalesce("host", zone_col)).drop("host")


def _improves_balance(weight: Column, other_weight: Column) -> Column:
    """Check whether merging two zones reduces their total squared deviation from the target weight."""
    return weight.cast("double") * other_weight < _TARGET_ZONE_WEIGHT**2 / 2


def _select_merges(zone_edges: DataFrame) -> DataFrame:
    """Return the zones (``src``) to merge next, with their target zone (``host``) and ``merged_weight``."""
    src_weight = F.col("src_weight")
    dst_weight = F.col("dst_weight")
    pair = F.array_sort(F.array("src", "dst"))
    jitter = 2 + F.pmod(F.xxhash64("trial", pair), F.lit(1000)) / 1000
    affinity = F.col("links") * jitter / (src_weight.cast("double") * dst_weight)
    priority = F.struct(
        (src_weight + dst_weight <= _ZONE_WEIGHT_SOFT_LIMIT).alias("fits"),
        affinity,
        pair,
    )
    candidates = zone_edges.withColumn("appeal", priority).where(
        F.col("appeal.fits") | _improves_balance(src_weight, dst_weight)
    )
    proposals = first_per_key(candidates, ["trial", "src"], [F.desc("appeal")])

    # Emit each proposal for both endpoints. A zone's own proposal ranks first, and appears twice if mutual.
    host_window = Window.partitionBy("trial", "host").orderBy(
        F.desc("appeal"), "is_guest"
    )
    dst_is_heavier = (dst_weight > src_weight) | (
        (dst_weight == src_weight) & (F.col("dst") > F.col("src"))
    )
    is_mutual = (
        F.col("is_guest")
        & (F.col("appeal") == F.first("appeal").over(host_window))
        & dst_is_heavier
    )
    running_weight = F.col("together")
    allow_oversize = ~F.col("appeal.fits") & _improves_balance(
        src_weight, running_weight - src_weight
    )
    return (
        proposals.withColumn("host", F.explode(F.array("src", "dst")))
        .withColumn("is_guest", F.col("host") == F.col("dst"))
        .withColumns(
            {"returned": is_mutual, "together": F.sum(src_weight).over(host_window)}
        )
        .withColumn(
            "hosting", F.max("returned").over(Window.partitionBy("trial", "host"))
        )
        .where("hosting")
        .where(
            ~F.col("is_guest")
            | F.col("returned")
            | (running_weight <= _TARGET_ZONE_WEIGHT)
            | allow_oversize
        )
        .withColumn(
            "merged_weight", F.sum(src_weight).over(Window.partitionBy("trial", "host"))
        )
        .select("trial", "src", "host", "merged_weight")
    )


def _select_best_trials(assignments: DataFrame, zone_edges: DataFrame) -> DataFrame:
    zones = assignments.groupBy("area", "trial", "zone").agg(
        F.sum("weight").alias("weight")
    )
    imbalance_costs = zones.select(
        "area",
        "trial",
        ((F.col("weight") / _TARGET_ZONE_WEIGHT - 1) ** 2).alias("cost"),
    )
    cut_costs = zone_edges.select("area", "trial", F.col("links") / 2 * LINK_COST)
    total_cost = F.sum(
        F.floor(F.col("cost") * _TARGET_ZONE_WEIGHT).cast("decimal(38,0)")
    ).alias("cost")
    trial_costs = (
        imbalance_costs.union(cut_costs).groupBy("area", "trial").agg(total_cost)
    )
    best_trials = first_per_key(trial_costs, ["area"], ["cost", "trial"])
    return assignments.join(
        materialize(best_trials), ["area", "trial"], "left_semi"
    ).select("id", "zone")
