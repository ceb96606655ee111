"""Shortest-path distances by hop count or road length."""

from collections.abc import Callable
from functools import cache, partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.graph import kernels
from hopfare.graph.frontier import CELL_KEY, breadth_first_search, relax_edges
from hopfare.graph.network import RoadNetwork
from hopfare.runtime import (
    persistent_scratch,
    materialize,
    materialize_counted,
    union_all,
)

Metric = Literal["hops", "road_length"]

HOPS: Metric = "hops"
"""Minimum number of edges, ignoring their lengths. Delivery fees are based on this metric."""

ROAD_LENGTH: Metric = "road_length"
"""Minimum total length, using only edges with a positive length."""

_SCHEMAS = {
    HOPS: "source string, id string, distance int",
    ROAD_LENGTH: "source string, id string, distance bigint",
}


def _locate_sources(network: RoadNetwork, landmarks: DataFrame) -> DataFrame:
    return network.locate(
        landmarks.selectExpr("neighborhood_id AS source").distinct(), "source"
    )


def _search_by_joins(
    edges: DataFrame,
    sources: DataFrame,
    metric: Metric,
    targets: DataFrame | None = None,
) -> DataFrame:
    if metric == HOPS:
        return union_all(
            breadth_first_search(edges, sources, targets)
        ).withColumnRenamed("hops", "distance")
    return relax_edges(edges, sources.selectExpr("source", "source AS id").distinct())


def compute_landmark_distances(
    network: RoadNetwork, landmarks: DataFrame, metric: Metric = HOPS
) -> DataFrame:
    """Compute the distance from every neighborhood to every reachable landmark.

    ``landmarks`` has a ``neighborhood_id`` column. Returns ``id``, ``landmark`` and the metric column.
    """
    distances = network.solve(
        _locate_sources(network, landmarks),
        _SCHEMAS[metric],
        in_memory=partial(kernels.all_distances, weighted=metric == ROAD_LENGTH),
        by_joins=partial(_search_by_joins, metric=metric),
    )
    return distances.selectExpr("id", "source AS landmark", f"distance AS {metric}")


def compute_trip_distances(
    network: RoadNetwork, trips: DataFrame, metric: Metric = HOPS
) -> DataFrame:
    """Compute the distance of each distinct trip from ``source`` to ``id``, omitting unroutable trips."""

    def by_joins(edges: DataFrame, pairs: DataFrame) -> DataFrame:
        return _search_by_joins(edges, pairs, metric, targets=pairs).join(
            pairs, CELL_KEY, "left_semi"
        )

    distances = network.solve(
        network.routable(trips),
        _SCHEMAS[metric],
        in_memory=partial(kernels.trip_distances, weighted=metric == ROAD_LENGTH),
        by_joins=by_joins,
    )
    return distances.withColumnRenamed("distance", metric)


def hops_within(network: RoadNetwork, sources: DataFrame, radius: int) -> DataFrame:
    """Return the ``id`` and ``hops`` of vertices within ``radius`` of each ``source`` in its ``area``."""
    return network.solve(
        sources.select("area", "source", F.lit(radius).alias("radius")).distinct(),
        "source string, id string, hops int",
        in_memory=kernels.surroundings,
        by_joins=lambda edges, start_vertices: union_all(
            breadth_first_search(edges, start_vertices)
        ),
    )


def build_distance_maps(
    network: RoadNetwork, neighborhoods: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Add a map from landmark to hop count to each neighborhood, empty if no landmark is reachable."""

    def by_joins(edges: DataFrame, sources: DataFrame) -> DataFrame:
        distances = union_all(breadth_first_search(edges, sources))
        return distances.selectExpr("id", "array(struct(source, hops)) AS entries")

    schema = "id string, entries array<struct<source: string, hops: int>>"
    entries = network.solve(
        _locate_sources(network, landmarks), schema, kernels.hops_by_place, by_joins
    )
    merged_map = F.map_from_entries(F.sort_array(F.flatten(F.collect_list("entries"))))
    distance_maps = entries.groupBy("id").agg(merged_map.alias("distances"))
    return (
        neighborhoods.join(distance_maps, "id", "left")
        .withColumn(
            "distances", F.coalesce("distances", F.create_map().cast("map<string,int>"))
        )
        .withColumn("reachable", F.size("distances"))
        .withColumn("nearest_hops", F.array_min(F.map_values("distances")))
    )


def compute_hop_updates(
    hops: DataFrame,
    old_network: RoadNetwork,
    new_network: RoadNetwork,
    landmarks: DataFrame,
) -> DataFrame:
    """Return the landmark distances that are new or shorter after roads are added to the network.

    ``hops`` is the distance table for ``old_network``. Only areas with a new road are recomputed.
    """
    # Force sort-merge joins: a stored distance takes about a byte, so Spark's file size estimate
    # would lead it to broadcast millions of rows.
    old_roads = old_network.roads.hint("merge")
    old_hops = hops.hint("merge")
    changed_areas = (
        new_network.roads.join(old_roads, ["src", "dst"], "left_anti")
        .select("area")
        .distinct()
    )
    affected = new_network.locate(landmarks, "neighborhood_id").join(
        changed_areas, "area", "left_semi"
    )
    return (
        compute_landmark_distances(new_network, affected)
        .withColumnRenamed("hops", "new_hops")
        .join(
            old_hops.withColumnRenamed("hops", "old_hops"), ["id", "landmark"], "left"
        )
        .where("old_hops IS NULL OR new_hops < old_hops")
        .select("id", "landmark", "old_hops", "new_hops")
    )


class CachedHops(NamedTuple):
    """A materialized table of ``source``, ``id`` and ``hops``, with its row count."""

    rows: DataFrame
    count: int


class LandmarkHopsCache:
    """Incremental cache of hop counts to the requested landmarks, for a static road network.

    ``stored`` is an optional result of :func:`compute_landmark_distances` that pre-populates the cache.
    The network is built lazily, on a cache miss for a landmark in ``neighborhoods``. The search from
    each landmark runs only once.
    """

    def __init__(
        self,
        build_network: Callable[[], RoadNetwork],
        neighborhoods: DataFrame,
        stored: DataFrame | None = None,
    ):
        self._network = cache(build_network)
        self._parts = []
        self._searched = None
        self._places = neighborhoods
        if stored is not None:
            self._parts.append(
                CachedHops(
                    stored.withColumnRenamed("landmark", "source"), stored.count()
                )
            )
            self._searched = materialize(
                stored.where("hops = 0").selectExpr("id AS neighborhood_id")
            )

    def covering(self, landmarks: DataFrame) -> CachedHops:
        """Compute hops for any uncached ``neighborhood_id`` in ``landmarks`` and return the full table."""
        requested = landmarks.select("neighborhood_id").dropna()
        with persistent_scratch():
            if self._searched is None:
                self._searched = materialize(requested.distinct())
                self._search_from(self._searched)
            elif not (
                uncached := requested.join(
                    self._searched, "neighborhood_id", "left_anti"
                )
            ).isEmpty():
                uncached = materialize(uncached.distinct())
                if (
                    not uncached.toDF("id")
                    .join(self._places, "id", "left_semi")
                    .isEmpty()
                ):
                    self._search_from(uncached)
                self._searched = materialize(uncached.union(self._searched))
        dfs, counts = zip(*self._parts)
        return CachedHops(union_all(dfs), sum(counts))

    def _search_from(self, landmarks: DataFrame) -> None:
        """Cache hops for ``landmarks``. Size-tiered compaction avoids a full rewrite on small additions."""
        hops = compute_landmark_distances(self._network(), landmarks).withColumnRenamed(
            "landmark", "source"
        )
        part = CachedHops(*materialize_counted(hops))
        while self._parts and self._parts[-1].count <= 2 * part.count:
            part = CachedHops(
                *materialize_counted(part.rows.unionByName(self._parts.pop().rows))
            )
        self._parts.append(part)
        self._places = self._network().places
