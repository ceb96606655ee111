"""Convert stored road links to graph edges, and validate new links before they are appended."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.runtime import materialize
from hopfare.schemas import LINK_KEY


def project_edges(links: DataFrame) -> DataFrame:
    """Rename the link key columns to ``src`` and ``dst``."""
    return links.withColumnsRenamed(dict(zip(LINK_KEY, ["src", "dst"])))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with a ``reversed`` flag. Edges are not deduplicated."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    both_directions = """inline(array(
        struct(src, dst, false AS reversed), struct(dst AS src, src AS dst, true AS reversed)))"""
    return edges.select(F.expr(both_directions), *attribute_cols)


def join_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add the endpoint names and a ``listed`` flag that is true if both endpoints are in ``vertices``."""
    for endpoint in ("src", "dst"):
        lookup = vertices.selectExpr(
            f"id AS {endpoint}",
            f"name AS {endpoint}_name",
            f"true AS {endpoint}_listed",
        )
        edges = edges.join(lookup, endpoint, "left")
    endpoints_exist = F.isnotnull("src_listed") & F.isnotnull("dst_listed")
    return edges.withColumn("listed", endpoints_exist).drop("src_listed", "dst_listed")


def filter_edges_by_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep only the edges with both endpoints in ``vertices``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            vertices.selectExpr(f"id AS {endpoint}"), endpoint, "left_semi"
        )
    return edges


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate links by unordered id pair, keeping the minimum distance."""
    return (
        project_edges(links)
        .where("src <> dst")
        .groupBy(
            F.least("src", "dst").alias("low_id"),
            F.greatest("src", "dst").alias("high_id"),
        )
        .agg(
            F.min("distance").alias("distance"),
            F.count("*").alias("stored_rows"),
            (~F.min("distance").eqNullSafe(F.max("distance"))).alias("conflicting"),
        )
    )


def join_edge(pairs: DataFrame, edges: DataFrame, prefix: str) -> DataFrame:
    """Left-join ``edges`` on ``src`` and ``dst``, adding ``<prefix>_found`` and ``<prefix>_distance``."""
    found_col = f"{prefix}_found"
    lookup = edges.selectExpr(
        "src", "dst", f"true AS {found_col}", f"distance AS {prefix}_distance"
    )
    return pairs.join(lookup, ["src", "dst"], "left").fillna(False, found_col)


def validate_proposed_links(
    proposed: DataFrame, neighborhoods: DataFrame, links: DataFrame
) -> DataFrame:
    """Report whether each proposed ordered pair is valid and whether it is already linked."""
    stored_edges = project_edges(links)
    pairs = (
        project_edges(proposed.dropna(subset=LINK_KEY)).groupBy("src", "dst").count()
    )
    pairs = join_edge(pairs, stored_edges, "stored")
    pairs = join_edge(
        pairs,
        stored_edges.selectExpr("dst AS src", "src AS dst", "distance"),
        "reverse",
    )
    status = (
        F.when(F.col("src") == F.col("dst"), "self_link")
        .when(~F.col("listed"), "unknown_neighborhood")
        .when(F.col("stored_found") | F.col("reverse_found"), "linked")
        .otherwise("not_linked")
    )
    return (
        join_endpoints(pairs, neighborhoods)
        .select("src", "dst", "count", "stored_distance", "reverse_distance", status)
        .toDF(*LINK_KEY, "proposals", "stored_distance", "reverse_distance", "status")
    )


def split_new_links(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch of links into accepted and rejected rows, keeping the stored table's key unique.

    For each new key, one row with the minimum distance is accepted. Rejected rows have a ``reason``,
    with exact duplicates counted in ``copies``. A row that ``stored`` flags as ``appended`` and that the
    batch would insert again is treated as already applied, so replaying a batch gives the same rejects.
    """
    min_distances = materialize(
        batch.groupBy(*LINK_KEY).agg(F.min("distance").alias("least"))
    )
    pairs = min_distances.join(
        stored.withColumnRenamed("distance", "stored"), LINK_KEY, "left"
    ).selectExpr(
        *LINK_KEY,
        "least",
        "appended IS NULL AS is_new",
        "appended IS NULL OR (appended AND stored <=> least) AS is_ours",
    )
    pairs = pairs.dropna(subset=LINK_KEY)
    rejected = (
        batch.groupBy(*LINK_KEY, "distance")
        .count()
        .join(pairs, LINK_KEY, "left")
        .selectExpr(
            *batch.columns,
            "count - if(is_ours AND distance <=> least, 1, 0) AS copies",
            """CASE WHEN is_ours THEN 'repeated_in_batch' WHEN NOT is_ours THEN 'key_exists'
                    ELSE 'missing_id' END AS reason""",
        )
    )
    accepted = pairs.where("is_new").selectExpr(*LINK_KEY, "least AS distance")
    return accepted, rejected.where("copies > 0")
