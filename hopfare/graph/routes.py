"""Compute shortest routes for trips and the resulting traffic on each link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.graph import kernels
from hopfare.graph.frontier import CELL_KEY, breadth_first_search, step
from hopfare.graph.network import RoadNetwork
from hopfare.runtime import materialize, union_all


def find_shortest_routes(network: RoadNetwork, trips: DataFrame) -> DataFrame:
    """Add a minimum-hop ``route``, including both endpoints, to each routable row of trip counts.

    Ties are broken by the smallest predecessor id at each stop, so the result is deterministic.
    """
    schema = "source string, id string, trips bigint, route array<string>"
    return network.solve(
        network.routable(trips), schema, kernels.trip_routes, _backtrack_routes
    )


def _backtrack_routes(edges: DataFrame, trips: DataFrame) -> DataFrame:
    """Reconstruct all routes by backtracking from their destinations, one BFS level at a time."""
    partial_routes = []
    for level in reversed(breadth_first_search(edges, trips, targets=trips)):
        level_trips = trips.join(level, CELL_KEY, "left_semi")
        level_trips = level_trips.selectExpr(
            "*", "id AS stop", "array()::array<string> AS route"
        )
        extended_routes = (
            union_all([level_trips, *partial_routes])
            .join(
                level.selectExpr("source", "id AS stop", "parent"), ["source", "stop"]
            )
            .selectExpr(
                *trips.columns, "parent AS stop", "array_prepend(route, stop) AS route"
            )
        )
        partial_routes = [materialize(extended_routes)]
    return partial_routes[0]


def compute_link_traffic(network: RoadNetwork, trips: DataFrame) -> DataFrame:
    """Compute the ``trips`` on every link, splitting each trip evenly across its minimum-hop routes.

    Routes are never enumerated. A forward pass counts them from the source, and a backward pass
    distributes the trips in proportion to the counts (Brandes, "A faster algorithm for betweenness
    centrality", 2001). Counts are kept in log space because they would overflow on a street grid.
    """
    schema = "src string, dst string, trips double"
    loads = network.solve(
        network.routable(trips), schema, kernels.link_loads, _backpropagate_trips
    )
    return (
        loads.union(network.roads.selectExpr("src", "dst", "0D AS trips"))
        .groupBy(F.col("src").alias("low_id"), F.col("dst").alias("high_id"))
        .agg(F.sum("trips").alias("trips"))
    )


def _compute_route_fractions(
    edges: DataFrame, levels: list[DataFrame]
) -> list[DataFrame]:
    """Return, per BFS level, the fraction (``share``) of each cell's shortest routes via each parent."""
    level_fractions = []
    route_counts = levels[0].selectExpr(*CELL_KEY, "0D AS log_routes")
    for level in levels[1:]:
        in_edges = step(route_counts.withColumnRenamed("log_routes", "via"), edges)
        in_edges = materialize(in_edges.join(level, CELL_KEY, "left_semi"))
        max_log_counts = materialize(
            in_edges.groupBy(*CELL_KEY).agg(F.max("via").alias("peak"))
        )
        log_sum_exp = F.expr("max(peak) + ln(sum(exp(via - peak))) AS log_routes")
        route_counts = materialize(
            in_edges.join(max_log_counts, CELL_KEY).groupBy(*CELL_KEY).agg(log_sum_exp)
        )
        fraction_expr = "exp(via - log_routes) AS share"
        level_fractions.append(
            in_edges.join(route_counts, CELL_KEY).selectExpr(
                *CELL_KEY, "parent", fraction_expr
            )
        )
    return level_fractions


def _backpropagate_trips(edges: DataFrame, trips: DataFrame) -> DataFrame:
    flows = [
        trips.selectExpr(*CELL_KEY, "id AS parent", "double(trips) AS trips").where(
            "false"
        )
    ]
    for fractions in reversed(
        _compute_route_fractions(
            edges, breadth_first_search(edges, trips, targets=trips)
        )
    ):
        through_trips = flows[-1].selectExpr("source", "parent AS id", "trips")
        inflow = (
            union_all([trips, through_trips])
            .groupBy(*CELL_KEY)
            .agg(F.sum("trips").alias("trips"))
        )
        flow = fractions.join(inflow, CELL_KEY).selectExpr(
            *CELL_KEY, "parent", "trips * share AS trips"
        )
        flows.append(materialize(flow))
    endpoint_exprs = ["least(parent, id) AS src", "greatest(parent, id) AS dst"]
    return union_all(flows).selectExpr(*endpoint_exprs, "trips")
