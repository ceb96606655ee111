"""The road network, partitioned into connected components called areas.

Routes never cross areas, so areas are the unit of parallelism. An area whose links fit in one task is
searched in memory, sharded across several tasks if it has many sources. This takes one shuffle,
regardless of route length. Larger areas are searched with one join per hop. Both strategies are exact
and run to convergence, so partial results are never returned.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hopfare.graph.components import assign_areas
from hopfare.graph.kernels import AreaGraph, Columns
from hopfare.graph.links import (
    filter_edges_by_vertices,
    project_edges,
    symmetrize_edges,
)
from hopfare.operators.skew import num_tasks_for_rows
from hopfare.runtime import (
    submit_in_background,
    materialize,
    materialize_with_metrics,
    rows_per_task,
    union_all,
)

# Target number of source neighborhoods per task. Areas with more are sharded across tasks.
SOURCES_PER_TASK = 256

# Each shard replicates its area, so cap sharding by source at what keeps all cores busy.
MAX_SHARDS_PER_CORE = 4

LINKS_PER_PARTITION = 50_000
ROWS_PER_BATCH = 50_000

Kernel = Callable[[AreaGraph, pa.Table], Iterator[Columns]]
JoinSearch = Callable[[DataFrame, DataFrame], DataFrame]


class _AreaLayout(NamedTuple):
    links: DataFrame
    link_count: int
    most_places: int
    oversized: DataFrame | None


class _BucketPlan(NamedTuple):
    """The number of buckets (``lots``) per ``area`` for hash-partitioning values by the ``topic`` column."""

    topic: str
    areas: DataFrame
    most: int
    tasks: int
    crowded: DataFrame | None


def _find_areas(neighborhoods: DataFrame, neighbors: DataFrame) -> _AreaLayout:
    """Label each link with its area. A self-loop on every neighborhood preserves the isolated ones."""
    row_limit = rows_per_task(neighborhoods.sparkSession)
    roads = project_edges(neighbors).where("src <> dst")
    roads = roads.selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        "if(distance > 0, distance, NULL) AS length",
    )
    roads = filter_edges_by_vertices(roads, neighborhoods).groupBy("src", "dst")
    self_loops = neighborhoods.selectExpr("id AS src", "id AS dst")
    links = assign_areas(
        union_all([roads.agg(F.min("length").alias("length")), self_loops])
    )

    area_sizes = links.groupBy("area").agg(
        F.expr("count(*) AS links"), F.expr("count_if(src = dst) AS places")
    )
    link_count, max_links, max_vertices = area_sizes.selectExpr(
        "ifnull(sum(links), 0)", "ifnull(max(links), 0)", "ifnull(max(places), 0)"
    ).first()
    oversized = area_sizes.where(F.col("links") > row_limit).select("area")
    return _AreaLayout(
        links,
        link_count,
        max_vertices,
        materialize(oversized) if max_links > row_limit else None,
    )


class RoadNetwork:
    """An undirected graph of neighborhoods and links. Links with an unknown endpoint are dropped.

    Areas are computed once, in the background, so the caller can process its orders concurrently.
    """

    def __init__(self, neighborhoods: DataFrame, neighbors: DataFrame):
        self._spark = neighborhoods.sparkSession
        self._areas = submit_in_background(
            self._spark, partial(_find_areas, neighborhoods, neighbors)
        )

    @property
    def links(self) -> DataFrame:
        """``area, src, dst, length``: one row per linked pair, plus a self-loop per neighborhood.

        ``src`` is the smaller id. ``length`` is the minimum positive stored distance, or null if none.
        """
        return self._areas.result().links

    @property
    def places(self) -> DataFrame:
        """The ``id`` and ``area`` of every neighborhood."""
        return self.links.where("src = dst").selectExpr("src AS id", "area")

    @property
    def roads(self) -> DataFrame:
        """The rows of ``links``, excluding self-loops."""
        return self.links.where("src <> dst")

    def locate(self, rows: DataFrame, id_col: str) -> DataFrame:
        """Add the ``area`` of the neighborhood in ``id_col``, dropping rows with an unknown id."""
        return rows.join(self.places.toDF(id_col, "area"), id_col)

    def routable(self, trips: DataFrame) -> DataFrame:
        """Keep the trips that have a route from ``source`` to ``id``, and add their ``area``."""
        return self.locate(trips, "source").join(
            self.places, ["id", "area"], "left_semi"
        )

    def solve(
        self,
        rows: DataFrame,
        schema: str,
        in_memory: Kernel,
        by_joins: JoinSearch,
        values: DataFrame | None = None,
        split: bool = True,
        topic: str | None = None,
    ) -> DataFrame:
        """Run a graph search for ``rows``, which each have an ``area`` and a ``source`` neighborhood in it.

        ``in_memory`` receives an area that fits in one task and a shard of its rows, or all of them if
        ``split`` is false. ``by_joins`` receives the symmetrized edges and the rows of all other areas.
        Both must return ``schema``.

        ``values`` holds the neighborhood attributes that ``in_memory`` needs, keyed by ``area`` and ``id``.
        There must be at most one value per neighborhood and one row per pair of neighborhoods.

        These limits don't apply if both have a ``topic`` column and each row needs only the values with
        the same topic. Each area's topics are then hashed into task-sized buckets, and an area where a
        single topic has too many values for one task falls back to ``by_joins``.
        """
        oversized = self._areas.result().oversized
        bucket_plan = _plan_buckets(values, topic) if topic else None
        if bucket_plan and bucket_plan.crowded is not None:
            oversized = (
                bucket_plan.crowded
                if oversized is None
                else oversized.union(bucket_plan.crowded)
            )
        if oversized is None:
            return self._solve_in_memory(
                rows, schema, in_memory, values, split, bucket_plan
            )
        small_area_rows = rows.join(oversized, "area", "left_anti")
        kernel_result = self._solve_in_memory(
            small_area_rows, schema, in_memory, values, split, bucket_plan
        )
        edges = symmetrize_edges(self.roads.join(oversized, "area", "left_semi"))
        join_result = by_joins(
            materialize(edges.select("src", "dst", "length")),
            materialize(rows.join(oversized, "area", "left_semi").drop("area")),
        )
        return kernel_result.union(
            join_result.select(
                [F.col(f.name).cast(f.dataType) for f in kernel_result.schema]
            )
        )

    def _solve_in_memory(
        self,
        rows: DataFrame,
        schema: str,
        kernel: Kernel,
        values: DataFrame | None,
        split: bool,
        bucket_plan: _BucketPlan | None,
    ) -> DataFrame:
        """Co-partition rows and links by area and apply ``kernel``. Query rows have a null ``src``."""
        layout = self._areas.result()
        group_cols = ["area"]
        query_cols = rows.drop("area").columns
        graph_dfs = [self.links]
        if values is not None:
            graph_dfs.append(
                values.withColumn("dst", F.col("id")).withColumnRenamed("id", "src")
            )
        # A search costs far more per byte than AQE assumes when coalescing partitions.
        num_cores = self._spark.sparkContext.defaultParallelism
        num_partitions = max(num_cores, layout.link_count // LINKS_PER_PARTITION)
        is_large = max(layout.link_count, layout.most_places**2) > rows_per_task(
            self._spark
        )
        if bucket_plan:
            num_partitions = max(num_partitions, bucket_plan.tasks)
            if bucket_plan.most > 1:
                rows, *graph_dfs = _assign_buckets(rows, *graph_dfs, bucket_plan)
                group_cols.append("lot")
        if split and (is_large or bucket_plan):
            shard_counts, num_extra_shards = _count_shards(rows, group_cols)
            rows, *graph_dfs = _distribute_to_shards(
                rows, graph_dfs, shard_counts, group_cols
            )
            group_cols.append("share")
            num_partitions += num_extra_shards
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(list(batches))
            queries = group.select(query_cols).filter(group["src"].is_null())
            if len(queries):
                for columns in kernel(
                    AreaGraph(group.filter(group["src"].is_valid())), queries
                ):
                    result = (
                        pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
                    )
                    yield from result.to_batches(ROWS_PER_BATCH)

        partitioned = union_all([rows, *graph_dfs]).repartition(
            num_partitions, *group_cols
        )
        return partitioned.groupBy(*group_cols).applyInArrow(run_kernel, schema)


def _plan_buckets(values: DataFrame, topic: str) -> _BucketPlan:
    spark = values.sparkSession
    agg_exprs = [
        "sum(count) AS size",
        f"max(count) > {rows_per_task(spark)} AS crowded",
    ]
    area_sizes = (
        values.groupBy("area", topic)
        .count()
        .groupBy("area")
        .agg(*map(F.expr, agg_exprs))
    )
    area_sizes, metrics = materialize_with_metrics(
        area_sizes.withColumn("lots", num_tasks_for_rows(spark, F.col("size"))),
        most=F.max("lots"),
        tasks=num_tasks_for_rows(spark, F.sum("size")),
        crowded=F.count_if("crowded"),
    )
    skewed_areas = (
        area_sizes.where("crowded").select("area") if metrics["crowded"] else None
    )
    max_buckets = metrics["most"] or 0
    num_tasks = metrics["tasks"] or 0
    return _BucketPlan(
        topic, area_sizes.select("area", "lots"), max_buckets, num_tasks, skewed_areas
    )


def _assign_buckets(
    rows: DataFrame, links: DataFrame, values: DataFrame, bucket_plan: _BucketPlan
) -> list[DataFrame]:
    """Hash rows and values into buckets (``lot``) by topic, and replicate the links to every bucket."""

    def with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        return df.join(bucket_plan.areas, "area").withColumn("lot", bucket).drop("lots")

    hash_bucket = F.pmod(F.hash(bucket_plan.topic), "lots")
    all_buckets = F.expr("explode(sequence(0, lots - 1))")
    return [
        with_bucket(rows, hash_bucket),
        with_bucket(links, all_buckets),
        with_bucket(values, hash_bucket),
    ]


def _count_shards(rows: DataFrame, group_cols: list[str]) -> tuple[DataFrame, int]:
    """Return each group's shard count (``shares``) and the total number of shards beyond one per group.

    ``splits`` is the number of shards needed for the group's source with the most rows.
    """
    spark = rows.sparkSession
    max_shards = spark.sparkContext.defaultParallelism * MAX_SHARDS_PER_CORE
    source_shards = F.least(F.ceil(F.count("*") / SOURCES_PER_TASK), F.lit(max_shards))
    num_shards = (
        F.greatest(source_shards, num_tasks_for_rows(spark, F.sum("count")))
        .cast("int")
        .alias("shares")
    )
    num_splits = num_tasks_for_rows(spark, F.max("count")).alias("splits")
    shard_counts = (
        rows.groupBy(*group_cols, "source")
        .count()
        .groupBy(*group_cols)
        .agg(num_shards, num_splits)
    )
    shard_counts, metrics = materialize_with_metrics(
        shard_counts, extra=F.expr("sum(shares - 1)")
    )
    return shard_counts, metrics["extra"] or 0


def _distribute_to_shards(
    rows: DataFrame,
    graph_dfs: list[DataFrame],
    shard_counts: DataFrame,
    group_cols: list[str],
) -> list[DataFrame]:
    """Hash each group's rows into shards (``share``), and replicate ``graph_dfs`` to every shard.

    A source's rows are salted across as few shards as possible, since each shard repeats its search.
    A group without rows gets no shard, so its links are dropped.
    """

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return (
            df.join(shard_counts, group_cols)
            .withColumn("share", shard)
            .drop("shares", "splits")
        )

    salted_shard = F.pmod(
        F.hash("source").cast("long") + F.pmod(F.hash(*rows.columns), "splits"),
        "shares",
    )
    replicated = [
        with_shard(df, F.expr("explode(sequence(0L, shares - 1))")) for df in graph_dfs
    ]
    return [with_shard(rows, salted_shard), *replicated]
