"""Shared helpers that build job inputs from the source tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from hopfare.graph.distances import LandmarkHopsCache
from hopfare.graph.network import RoadNetwork
from hopfare.operators.lifecycle import final_orders
from hopfare.operators.quoting import Marketplace
from hopfare.runtime import submit_in_background
from hopfare.schemas import LINK_KEY
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables


def _has_stored_table(tables: Tables, stored: str | None, table_name: str) -> bool:
    return bool(stored) and OutputFolder(tables.spark, stored).has(table_name)


def _read_road_tables(
    tables: Tables, stored: str | None
) -> tuple[DataFrame, DataFrame]:
    if not _has_stored_table(tables, stored, "edges"):
        return tables["neighborhoods"], tables["neighbors"]
    folder = OutputFolder(tables.spark, stored)
    links = folder.read("edges").where("NOT reversed").select("src", "dst", "distance")
    return folder.read("vertices"), links.toDF(*LINK_KEY, "distance")


def load_road_network(tables: Tables, stored: str | None = None) -> RoadNetwork:
    """Load the road network from ``vertices`` and ``edges`` in ``stored``, falling back to the source."""
    return RoadNetwork(*_read_road_tables(tables, stored))


def load_hop_table(tables: Tables, stored: str | None = None) -> LandmarkHopsCache:
    """Build the road network's hop count cache, seeded from ``hops`` in ``stored`` if it exists."""
    neighborhoods, links = _read_road_tables(tables, stored)
    stored_hops = (
        OutputFolder(tables.spark, stored).read("hops")
        if _has_stored_table(tables, stored, "hops")
        else None
    )
    return LandmarkHopsCache(
        partial(RoadNetwork, neighborhoods, links), neighborhoods, stored_hops
    )


def marketplace(tables: Tables, stored: str | None = None) -> Marketplace:
    """Load the customers, stores, products and roads. See :func:`make_marketplace_loader` for ``stored``."""
    if stored:
        return make_marketplace_loader(tables, stored)()
    return Marketplace(
        tables["app_users"],
        tables["stores"],
        tables["products"],
        load_road_network(tables),
    )


def make_marketplace_loader(
    tables: Tables, stored: str | None = None
) -> Callable[[], Marketplace]:
    """Return a function that loads the latest customers, stores and products on each call.

    The road network is static, so hop counts are computed once and extended only for new store
    neighborhoods. ``stored`` is an output directory of the merge, graph and distance jobs. Any of
    ``app_users``, ``stores``, ``products``, the graph and ``hops`` found there override the source.
    """

    def read_latest(table_name: str) -> DataFrame:
        return (
            OutputFolder(tables.spark, stored).read(table_name)
            if _has_stored_table(tables, stored, table_name)
            else tables[table_name]
        )

    hops_cache = load_hop_table(tables, stored)
    warmup_future = submit_in_background(
        tables.spark, lambda: hops_cache.covering(read_latest("stores"))
    )

    def load_marketplace() -> Marketplace:
        warmup_future.result()
        stores = read_latest("stores")
        return Marketplace(
            read_latest("app_users"),
            stores,
            read_latest("products"),
            hops_cache.covering(stores),
        )

    return load_marketplace


def build_final_orders(tables: Tables, *keep: str) -> DataFrame:
    """Return the final state of every order, with its outcome and the extra columns in ``keep``."""
    requests = tables["order_requests"]
    decisions = tables["order_decisions"]
    return final_orders(requests, decisions, tables["stock"], marketplace(tables), keep)
