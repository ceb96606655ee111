"""Find the connected components (areas) of the road graph.

Edges are range-partitioned by id and each task first labels its local components. Nearby vertices tend
to have nearby ids, so usually only a few boundary vertices end up in more than one local component.

The local components that share a vertex form a graph of their own, which randomised contraction shrinks
regardless of the id distribution: every vertex is grouped by the minimum-hash vertex among itself and
its neighbors. Each iteration reduces the vertex count by a constant factor, even on long paths, until
the remaining graph fits in one task. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hopfare.graph import kernels
from hopfare.graph.links import symmetrize_edges
from hopfare.runtime import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    rows_per_task,
)


def assign_areas(edges: DataFrame) -> DataFrame:
    """Materialize undirected ``src``-``dst`` edges with ``area``, the smallest id in their component."""
    partitioned_edges = edges.repartitionByRange("src", "dst").sortWithinPartitions(
        "src"
    )
    local_components, metrics = materialize_with_metrics(
        _label_local_components(partitioned_edges).withColumn(
            "task", F.spark_partition_id()
        ),
        links=F.count("*"),
        last_task=F.max("task"),
    )
    local_components = local_components.drop("task")
    if not metrics["last_task"] and metrics["links"] <= rows_per_task(
        edges.sparkSession
    ):
        return local_components
    component_edges = (
        local_components.selectExpr("explode(array(src, dst)) AS id", "area")
        .groupBy("id")
        .agg(F.collect_set("area").alias("names"))
        .selectExpr("array_min(names) AS src", "explode(names) AS dst")
    )
    return materialize(_merge_components(local_components, component_edges, seed=0))


def _label_local_components(edges: DataFrame) -> DataFrame:
    """Label each edge with an ``area``, using only the edges in the same partition."""
    label_partition = partial(
        kernels.label_pieces, most_links=rows_per_task(edges.sparkSession)
    )
    return edges.mapInArrow(
        label_partition, StructType([*edges.schema, StructField("area", StringType())])
    )


def _merge_components(
    df: DataFrame, component_edges: DataFrame, seed: int
) -> DataFrame:
    """Replace each row's ``area`` with the smallest label reachable through ``component_edges``."""
    component_edges = component_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    component_edges, num_edges = materialize_counted(
        component_edges.where("src <> dst").distinct()
    )
    if num_edges <= rows_per_task(df.sparkSession):
        labelled = _label_local_components(component_edges.coalesce(1))
    else:
        groups = materialize(_assign_group_leaders(component_edges, seed))
        grouped = component_edges.join(groups.toDF("src", "area"), "src")
        contracted = grouped.join(groups.toDF("dst", "other"), "dst").select(
            "area", "other"
        )
        labelled = _merge_components(grouped, contracted.toDF("src", "dst"), seed + 1)
    area_mapping = labelled.selectExpr(
        "explode(array(src, dst)) AS old_area", "area AS new_area"
    ).distinct()
    joined = df.join(
        materialize(area_mapping), F.col("area") == F.col("old_area"), "left"
    )
    return joined.withColumn("area", F.coalesce("new_area", "area")).select(*df.columns)


def _assign_group_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each non-isolated vertex to its ``leader``, the smallest id in its contraction group."""
    assignments = materialize(
        symmetrize_edges(edges.select("src", "dst").where("src <> dst"))
        .selectExpr("src", "explode(array(src, dst)) AS option")
        .groupBy("src")
        .agg(
            F.min(F.struct(F.xxhash64(F.lit(seed), "option"), "option"))[
                "option"
            ].alias("choice")
        )
    )
    leaders = materialize(
        assignments.groupBy("choice").agg(F.min("src").alias("leader"))
    )
    return assignments.join(leaders, "choice").select("src", "leader")
