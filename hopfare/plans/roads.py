"""Jobs that build, extend and audit the road graph."""

from pyspark.sql import DataFrame, SparkSession

from hopfare.graph.links import (
    canonicalize_links,
    validate_proposed_links,
    join_endpoints,
    project_edges,
    split_new_links,
    symmetrize_edges,
)
from hopfare.graph.structure import (
    compute_area_membership,
    find_bridges,
    compute_degrees,
    count_links_by_area,
)
from hopfare.plans.inputs import load_road_network
from hopfare.runtime import run_concurrently
from hopfare.schemas import SCHEMAS
from hopfare.sources.stored import OutputFolder
from hopfare.sources.tables import Tables


def build_route_graph(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the bidirectional road graph to ``vertices`` and ``edges``, and return the edges.

    Links with an endpoint missing from ``neighborhoods`` are written to ``dangling_links``.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    edges = join_endpoints(
        symmetrize_edges(project_edges(tables["neighbors"])), tables["neighborhoods"]
    )
    valid_edges = edges.where("listed").select(
        "src", "dst", "reversed", "distance", "src_name", "dst_name"
    )
    dangling_links = edges.where("NOT listed AND NOT reversed").select(
        "src", "dst", "distance"
    )
    published_edges, _, _ = run_concurrently(
        spark,
        lambda: folder.publish("edges", valid_edges),
        lambda: folder.publish("vertices", tables["neighborhoods"]),
        lambda: folder.publish("dangling_links", dangling_links),
    )
    return published_edges


def append_new_links(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append proposed links to ``neighbors``, skipping duplicate keys, and return the full table.

    Rejected rows are written to ``rejected_links`` with the reason.
    """
    tables = Tables(spark, source)
    folder = OutputFolder(spark, output)
    links_table = folder.table("neighbors", SCHEMAS["neighbors"]).create(
        tables["neighbors"]
    )

    def read_all_links() -> DataFrame:
        appended = links_table.added_in(*links_table.versions_after(0)).selectExpr(
            "*", "true AS appended"
        )
        return (
            links_table.read(version=0)
            .selectExpr("*", "false AS appended")
            .union(appended)
        )

    accepted, rejected = split_new_links(tables["new_links"], read_all_links())
    run_concurrently(
        spark,
        lambda: links_table.append(accepted),
        lambda: folder.publish("rejected_links", rejected),
    )
    return read_all_links()


def canonical_edges(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate links by unordered pair, keeping the minimum distance and flagging distance conflicts."""
    return canonicalize_links(Tables(spark, source)["neighbors"])


def check_proposed_links(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each proposed link already exists in either direction, with its stored distances."""
    tables = Tables(spark, source)
    return validate_proposed_links(
        tables["new_links"], tables["neighborhoods"], tables["neighbors"]
    )


def degree_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute each neighborhood's degree and flag those outside the expected range of two to four."""
    tables = Tables(spark, source)
    return compute_degrees(tables["neighborhoods"], tables["neighbors"])


def edge_count_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each connected component has at least 1.5 links per neighborhood."""
    return count_links_by_area(load_road_network(Tables(spark, source)))


def connected_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each neighborhood's connected component (its delivery area) and that component's store count."""
    tables = Tables(spark, source)
    return compute_area_membership(load_road_network(tables), tables["stores"])


def critical_links(spark: SparkSession, source: str) -> DataFrame:
    """Find bridge edges and count the customers left with no reachable store if each one is removed."""
    tables = Tables(spark, source)
    return find_bridges(
        load_road_network(tables), tables["app_users"], tables["stores"]
    )
