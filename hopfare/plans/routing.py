"""Jobs for distance computation, routing, store placement and delivery zone planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopfare.functions.money import distance_or_infinity
from hopfare.graph.coverage import (
    find_best_store_sites,
    compute_catchments,
    find_nearest_stores,
    estimate_customer_reach,
)
from hopfare.graph.distances import (
    ROAD_LENGTH,
    build_distance_maps,
    compute_landmark_distances,
    compute_hop_updates,
    compute_trip_distances,
)
from hopfare.graph.frontier import CELL_KEY
from hopfare.graph.network import RoadNetwork
from hopfare.graph.routes import find_shortest_routes, compute_link_traffic
from hopfare.graph.zones import plan_zones
from hopfare.operators.enrich import count_trips
from hopfare.operators.lifecycle import deduplicate_requests
from hopfare.operators.settlement import is_approved
from hopfare.plans.inputs import load_road_network
from hopfare.runtime import materialize, union_all
from hopfare.schemas import LINK_KEY
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables

_TRIP_NAMES = {
    "source": "store_neighborhood_id",
    "id": "user_neighborhood_id",
    "trips": "requests",
}


def _load_network_and_trips(
    tables: Tables, orders: DataFrame
) -> tuple[RoadNetwork, DataFrame]:
    network = load_road_network(tables)
    return network, materialize(
        count_trips(orders, tables["app_users"], tables["stores"])
    )


def landmark_hops(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite ``hops`` with the minimum hop count from each neighborhood to each store neighborhood."""
    tables = Tables(spark, source)
    hops = compute_landmark_distances(load_road_network(tables), tables["stores"])
    return OutputFolder(spark, output).publish("hops", hops)


def landmark_distance_map(spark: SparkSession, source: str) -> DataFrame:
    """Return each neighborhood with a map of reachable store neighborhoods to hop counts."""
    tables = Tables(spark, source)
    return build_distance_maps(
        load_road_network(tables), tables["neighborhoods"], tables["stores"]
    )


def landmark_weighted(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shortest road distance from each neighborhood to each store neighborhood."""
    tables = Tables(spark, source)
    return compute_landmark_distances(
        load_road_network(tables), tables["stores"], ROAD_LENGTH
    )


def refresh_hops_after_new_links(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert into ``hops`` and return the distances that the proposed links shorten or make reachable.

    Changes are relative to the baseline table that ``landmark_hops`` writes to the same ``output`` for
    the existing roads. The baseline is computed here if it is missing. Links from earlier refreshes of
    that baseline are persisted in ``opened_links`` and still apply, so hop counts never increase.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    base_network = load_road_network(tables)
    stores = tables["stores"]
    schema = "id string, landmark string, hops int"
    keys = ["id", "landmark"]
    hops = folder.table("hops", schema, keys=keys)
    if hops.version is None:
        hops.create(compute_landmark_distances(base_network, stores))
    base_version = hops.last_replaced()

    proposed_links = (
        tables["new_links"]
        .select(*LINK_KEY, F.lit(base_version).alias("since"))
        .dropna()
        .distinct()
    )
    opened_links = (
        folder.table("opened_links", proposed_links.schema, keys=LINK_KEY)
        .merge(proposed_links)
        .read()
    )
    links = union_all(
        [
            tables["neighbors"],
            opened_links.where(F.col("since") == base_version).drop("since"),
        ]
    )
    updated_network = RoadNetwork(tables["neighborhoods"], links)
    changes = materialize(
        compute_hop_updates(
            hops.read(base_version), base_network, updated_network, stores
        )
    )
    # If the table is still at the baseline, every changed row is known to differ, so skip the comparison.
    write = hops.upsert if hops.version == base_version else hops.merge
    write(changes.selectExpr(*keys, "new_hops AS hops"))
    return changes


def order_pair_distances(spark: SparkSession, source: str) -> DataFrame:
    """Return the hop count for each neighborhood pair in the order requests, or infinity if unreachable."""
    tables = Tables(spark, source)
    network, trips = _load_network_and_trips(tables, tables["order_requests"])
    return (
        trips.join(
            compute_trip_distances(network, trips.select(*CELL_KEY)), CELL_KEY, "left"
        )
        .select(
            "id",
            "source",
            "trips",
            distance_or_infinity(F.col("hops")).alias("distance"),
        )
        .withColumnsRenamed(_TRIP_NAMES)
    )


def delivery_routes(spark: SparkSession, source: str) -> DataFrame:
    """Find a minimum-hop route for each store-to-customer trip in the order requests."""
    tables = Tables(spark, source)
    routes = find_shortest_routes(
        *_load_network_and_trips(tables, tables["order_requests"])
    )
    with_hops = routes.selectExpr(
        *CELL_KEY, "trips", "size(route) - 1 AS hops", "route"
    )
    return with_hops.withColumnsRenamed(_TRIP_NAMES)


def link_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Compute approved deliveries per link, splitting each delivery evenly across its shortest paths."""
    tables = Tables(spark, source)
    approved = tables["order_decisions"].where(is_approved())
    return compute_link_traffic(*_load_network_and_trips(tables, approved))


def nearest_stores(spark: SparkSession, source: str, count: int = 3) -> DataFrame:
    """Return the ``count`` nearest stores for each neighborhood, ranked by hop count and then store id."""
    tables = Tables(spark, source)
    return find_nearest_stores(load_road_network(tables), tables["stores"], count)


def store_catchment(spark: SparkSession, source: str) -> DataFrame:
    """Count customers by store and hop distance, including how many of them have no closer store."""
    tables = Tables(spark, source)
    return compute_catchments(
        load_road_network(tables), tables["app_users"], tables["stores"]
    )


def best_new_store_site(spark: SparkSession, source: str) -> DataFrame:
    """Find the new store site per connected component that minimizes total hops to the nearest store."""
    tables = Tables(spark, source)
    return find_best_store_sites(
        load_road_network(tables), tables["app_users"], tables["stores"]
    )


def approx_customer_reach(
    spark: SparkSession, source: str, radius: int = 5
) -> DataFrame:
    """Estimate the number of customers within 1 to ``radius`` hops of each neighborhood."""
    tables = Tables(spark, source)
    return estimate_customer_reach(
        load_road_network(tables), tables["app_users"], radius
    )


def delivery_zones(spark: SparkSession, source: str, zone_size: int = 30) -> DataFrame:
    """Partition each town into connected zones of similar order volume, with few cross-zone links."""
    tables = Tables(spark, source)
    orders = deduplicate_requests(tables["order_requests"])
    return plan_zones(load_road_network(tables), tables["app_users"], orders, zone_size)
