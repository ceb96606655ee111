"""Distributed graph searches that use one join per hop, for areas too large for a single task.

``edges`` has ``src``, ``dst`` and ``length``, with every edge in both directions. Each iteration is
checkpointed to shared storage, which truncates lineage and limits recomputation to one hop if an
executor is lost.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopfare.operators.skew import top_per_key
from hopfare.runtime import (
    LoopScratch,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    union_all,
)

CELL_KEY = ["source", "id"]


def step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand each row along the outgoing edges of its ``id``, recording the old ``id`` as ``parent``."""
    out_edges = edges.selectExpr("src AS parent", "dst AS id", "length")
    return (
        frontier.drop("parent")
        .withColumnRenamed("id", "parent")
        .join(out_edges, "parent")
    )


def breadth_first_search(
    edges: DataFrame, sources: DataFrame, targets: DataFrame | None = None
) -> list[DataFrame]:
    """Return the BFS levels at 0, 1, 2, ... hops from each ``source``, as ``source, id, hops, parent``.

    A search stops at its ``radius``, if ``sources`` has that column and it isn't null, or once it has
    reached all of its ``targets``, an optional table of ``source, id`` pairs.
    """
    return list(_expand_levels(edges, sources, targets, nullcontext))


def iter_bfs_levels(edges: DataFrame, sources: DataFrame) -> Iterator[DataFrame]:
    """Yield BFS levels lazily. The checkpoints of earlier levels are deleted as the search advances."""
    return _expand_levels(
        edges, sources, None, LoopScratch(edges.sparkSession, keep=2).next_pass
    )


def _expand_levels(
    edges: DataFrame,
    sources: DataFrame,
    targets: DataFrame | None,
    iteration_context: Callable[[], AbstractContextManager],
) -> Iterator[DataFrame]:
    radius_expr = "radius" if "radius" in sources.columns else "int(NULL) AS radius"
    next_level = sources.selectExpr(
        "source", "source AS id", "string(NULL) AS parent", radius_expr
    ).distinct()
    levels = []
    while True:
        with iteration_context():
            level, row_count = materialize_counted(
                next_level.withColumn("hops", F.lit(len(levels)))
            )
        if levels and not row_count:
            return
        levels.append(level)
        yield level.drop("radius")
        frontier = level.where("radius IS NULL OR hops < radius")
        if targets is not None:
            targets = materialize(
                targets.select(*CELL_KEY).join(level, CELL_KEY, "left_anti")
            )
            frontier = frontier.join(
                targets.select("source").distinct(), "source", "left_semi"
            )
        # The graph is undirected, so any already visited neighbor must be in the last two levels.
        next_level = (
            step(frontier, edges)
            .groupBy(*CELL_KEY)
            .agg(F.min("parent").alias("parent"), F.min("radius").alias("radius"))
            .join(union_all(levels[-2:]), CELL_KEY, "left_anti")
        )


def relax_edges(
    edges: DataFrame, seeds: DataFrame, keep: int | None = None
) -> DataFrame:
    """Compute shortest distances from each seed's ``id`` with Bellman-Ford, as ``source, id, distance``.

    ``source`` is an arbitrary label for the seed. If ``keep`` is set, each vertex retains and propagates
    only that many nearest sources, ranked in ``place``, so the cost doesn't grow with the number of seeds.
    """
    edges = edges.where("length IS NOT NULL")
    shortest = seeds.selectExpr(*CELL_KEY, "0L AS distance", "true AS improved")
    scratch = LoopScratch(edges.sparkSession)
    while True:
        previous = shortest.selectExpr(*CELL_KEY, "distance", "distance AS known")
        candidates = step(shortest.where("improved"), edges).selectExpr(
            *CELL_KEY, "distance + length AS distance"
        )
        merged = (
            union_all([previous, candidates])
            .groupBy(*CELL_KEY)
            .agg(F.min("distance").alias("distance"), F.min("known").alias("known"))
            .selectExpr(*CELL_KEY, "distance", "NOT distance <=> known AS improved")
        )
        if keep is not None:
            merged = top_per_key(merged, ["id"], ["distance", "source"], keep)
        with scratch.next_pass():
            shortest, metrics = materialize_with_metrics(
                merged, changes=F.count_if("improved")
            )
        if not metrics["changes"]:
            return shortest.drop("improved")
