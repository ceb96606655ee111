"""DataFrame helpers shared by the corpus operators: sampling, ranking and connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopfare.graph.components import assign_areas
from hopfare.operators.skew import with_join_hint
from hopfare.runtime import materialize, materialize_counted


def draw(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def oversampling_fraction(sample_size: int, num_rows: int) -> float:
    """Return a sampling fraction very likely to select at least ``sample_size`` of ``num_rows`` rows."""
    return (1.25 * sample_size + 100) / max(num_rows, 1)


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, num_rows: int
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` of ``num_rows`` rows by hashing their unique ``key``."""
    return (
        df.where(draw(key) < oversampling_fraction(sample_size, num_rows))
        .orderBy(draw(key), key)
        .limit(sample_size)
    )


def with_rank(
    df: DataFrame, key: str, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a zero-based rank within each non-null ``key``, ordered by a hash of the ``order`` columns.

    Each key is split into as many blocks as there are shuffle partitions. Blocks are ranked in parallel
    and only their row counts are combined, so a hot key does not cause skew. ``df`` is read twice.
    """
    num_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = [key, "_block"]
    salted_df = df.withColumn("_block", F.floor(draw(*order) * num_blocks))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_block")) - F.col(
        "count"
    )
    offsets, size = materialize_counted(
        salted_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, offset.alias(rank_col))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(*block_keys).orderBy(draw(*order), *order)
        )
        - 1
    )
    ranked_df = salted_df.join(with_join_hint(offsets, size), block_keys).withColumn(
        rank_col, F.col(rank_col) + local_rank
    )
    return ranked_df.drop("_block")


def with_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``leader`` and ``component_size`` of each vertex's connected component.

    ``vertices`` should be materialized, with one row per group of duplicates: a unique string ``vertex``,
    its smallest member in ``first`` and its member count in ``copies``. Each edge references two vertices
    in ``src`` and ``dst``. The leader is the smallest ``first`` in the component.
    """
    edges, num_edges = materialize_counted(edges.distinct())
    if not num_edges:
        return vertices.withColumns(
            {"leader": F.col("first"), "component_size": F.col("copies")}
        )
    components = (
        assign_areas(edges)
        .selectExpr("explode(array(src, dst)) AS vertex", "area")
        .distinct()
    )
    connected, num_connected = materialize_counted(
        vertices.select("vertex", "first", "copies").join(
            with_join_hint(components, 2 * num_edges), "vertex"
        )
    )
    totals = connected.groupBy("area").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("members")
    )
    labels = connected.select("vertex", "area").join(
        with_join_hint(materialize(totals), num_connected), "area"
    )
    return materialize(
        vertices.join(with_join_hint(labels, num_connected), "vertex", "left").select(
            *vertices.columns,
            F.coalesce("leader", "first").alias("leader"),
            F.coalesce("members", "copies").alias("component_size"),
        )
    )
