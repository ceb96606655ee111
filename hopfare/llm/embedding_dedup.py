"""Find near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest (home) cell
(:mod:`hopfare.llm.multi_index`) and probes as many nearest cells as the target recall requires. Candidate
pairs are verified in double precision, so no link is below the threshold. Oversized cells are split into
tiles, and each tile emits link counts and a spanning forest instead of individual pairs.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopfare.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    list_lengths,
    map_slices,
    union_components,
)
from hopfare.llm.multi_index import MultiIndex, fit_index, rescale_vectors
from hopfare.llm.tables import bounded_sample, with_components
from hopfare.operators.skew import with_join_hint
from hopfare.runtime import materialize, materialize_counted, rows_per_task

TILE_ROWS = 1500

# Shuffling a vector costs about as much as a few hundred dot products, so this cell size minimizes cost.
_TARGET_CELL_ROWS = 256
_MIN_CODEBOOK_SIZE = 8
_SAMPLE_PER_CENTROID = 16


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.98,
    sample_size: int = 30_000,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``n_links``
    counts the other rows that are linked directly, and ``component_id`` is the smallest id in the connected
    component. The index is trained on at most ``sample_size`` distinct vectors, but covers all of them.
    Recall is about ``target_recall`` for pairs at the threshold, and higher for more similar pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, gets no links. Only vectors
    of equal dimension are compared; those outside the most common dimension are compared exhaustively.
    Duplicate rows link to each other and get the same result. Null ids are counted, but ``component_id``
    is null only if every id in the component is. Other columns are ignored, and empty input gives no rows.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1 and sample_size > 0):
        raise ValueError(
            "threshold and target_recall must be in (0, 1], and sample_size positive"
        )
    vectors_df = _add_vertex_id(embeddings)
    agg_exprs = [F.first("vector").alias("vector"), F.min("vec_id").alias("first")]
    distinct_df, num_distinct = materialize_counted(
        vectors_df.where("vertex IS NOT NULL")
        .groupBy("vertex")
        .agg(*agg_exprs, F.count("*").alias("copies"))
    )
    index = _train_index(distinct_df, threshold, target_recall, sample_size)
    tiles = _assign_tiles(distinct_df, index).groupBy(
        "cell", "resident_tile", "visitor_tile"
    )
    verified_df = tiles.applyInArrow(
        _make_tile_verifier(threshold), "vertex string, root string, links long"
    )
    matches_df = materialize(verified_df)

    edges_df = matches_df.where("vertex <> root").selectExpr(
        "root AS src", "vertex AS dst"
    )
    degrees_df = matches_df.groupBy("vertex").agg(F.sum("links").alias("links"))
    components_df = with_components(distinct_df.drop("vector"), edges_df).join(
        degrees_df, "vertex", "left"
    )
    component_id = F.coalesce("leader", "vec_id")
    return vectors_df.join(
        with_join_hint(materialize(components_df), num_distinct), "vertex", "left"
    ).select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    linked_df: DataFrame,
    threshold: float = 0.95,
    queries: int = 1000,
) -> float:
    """Return the fraction of true links that :func:`link_embeddings` found, or 1 if there are none.

    The ground truth is a brute-force comparison of at most ``queries`` rows with unique ids against all rows.
    """
    vectors_df = _add_vertex_id(embeddings).where("vertex IS NOT NULL")
    per_id_df = linked_df.groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.count("*").alias("rows")
    )
    candidates_df, num_candidates = materialize_counted(
        vectors_df.join(per_id_df.where("rows = 1"), "vec_id")
    )
    sample = bounded_sample(candidates_df, "vec_id", queries, num_candidates).toArrow()
    count_fn = partial(
        _count_neighbors, queries=sample["vector"].combine_chunks(), threshold=threshold
    )
    counts_df = vectors_df.select(
        map_slices(F.col("vector"), lambda: count_fn, "long").alias("close")
    )
    true_links = (counts_df.agg(F.sum("close")).first()[0] or 0) - len(sample)
    return pc.sum(sample["n_links"]).as_py() / true_links if true_links else 1.0


def _add_vertex_id(embeddings: DataFrame) -> DataFrame:
    """Add a ``vertex`` column holding a 128-bit hash of each valid vector, or null for an invalid one."""
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    vertex_id = F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(seed), vector)) for seed in range(2)]
    )
    return embeddings.select(
        "vec_id", vector.alias("vector"), F.when(is_valid, vertex_id).alias("vertex")
    )


def _train_index(
    distinct_df: DataFrame, threshold: float, target_recall: float, sample_size: int
) -> MultiIndex:
    dim_counts_df = distinct_df.groupBy(F.size("vector").alias("length")).count()
    most_common = dim_counts_df.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return MultiIndex([], probes=0)
    dim, num_vectors = most_common
    sample_df = bounded_sample(
        distinct_df.where(F.size("vector") == dim), "vertex", sample_size, num_vectors
    )
    vectors = _to_matrix(
        sample_df.select("vertex", "vector").toArrow().sort_by("vertex")["vector"]
    )
    codebook_size = min(
        math.isqrt(num_vectors // _TARGET_CELL_ROWS),
        sample_size // _SAMPLE_PER_CENTROID,
    )
    return fit_index(
        vectors, max(codebook_size, _MIN_CODEBOOK_SIZE), threshold, target_recall
    )


def _get_probe_cells(vectors: pa.ListArray, index: MultiIndex) -> pa.ListArray:
    """Return the cells that each vector probes.

    Vectors whose dimension differs from the index's share one negative cell id per dimension.
    """
    dims = list_lengths(vectors)
    is_indexed = dims == sum(codebook.shape[1] for codebook in index.codebooks)
    probe_counts = np.where(is_indexed, index.probes, 1)
    cells = np.repeat(-dims, probe_counts)
    if is_indexed.any():
        cells[np.repeat(is_indexed, probe_counts)] = index.cells(
            _to_matrix(vectors.filter(is_indexed))
        ).ravel()
    return to_list_array(cells, lengths_to_offsets(probe_counts))


def _assign_tiles(distinct_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Replicate vectors across tiles so that each query/base pair in a cell lands in exactly one tile.

    A cell's query vectors (``visitor_tile``) are those that probe it, and its base vectors
    (``resident_tile``) are those indexed in it.
    """
    cells = map_slices(
        F.col("vector"), lambda: partial(_get_probe_cells, index=index), "array<long>"
    )
    indexed_df = materialize(
        distinct_df.select("vertex", "vector", "copies", cells.alias("cells"))
    )
    probes_df = indexed_df.select(
        "*", F.col("cells")[0].alias("home"), F.explode("cells").alias("cell")
    )
    is_home_cell = F.col("cell") == F.col("home")

    tile_rows = min(TILE_ROWS, rows_per_task(distinct_df.sparkSession))
    grid_sizes_df = probes_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_home_cell) / tile_rows).alias("down"),
        F.ceil(F.count("*") / tile_rows).alias("across"),
    )
    oversized_df, num_oversized = materialize_counted(grid_sizes_df.where("across > 1"))
    grid_rows = F.greatest("down", F.lit(1))
    grid_cols = F.greatest("across", F.lit(1))
    row_bucket, col_bucket = (
        F.pmod(F.xxhash64("vertex"), size) for size in (grid_rows, grid_cols)
    )

    def make_tile_id(row: Column, col: Column) -> Column:
        return F.struct(row.alias("resident_tile"), col.alias("visitor_tile"))

    query_tiles = F.transform(
        F.sequence(F.lit(0), grid_rows - 1), lambda row: make_tile_id(row, col_bucket)
    )
    base_tiles = F.transform(
        F.sequence(F.lit(0), grid_cols - 1), lambda col: make_tile_id(row_bucket, col)
    )
    all_tiles = F.when(is_home_cell, F.array_union(query_tiles, base_tiles)).otherwise(
        query_tiles
    )
    return (
        probes_df.join(with_join_hint(oversized_df, num_oversized), "cell", "left")
        .select("*", F.inline(all_tiles))
        .withColumn("visits", F.col("visitor_tile") == col_bucket)
        .withColumn(
            "cells",
            F.when(
                is_home_cell & (F.col("resident_tile") == row_bucket), F.col("cells")
            ),
        )
        .drop("down", "across")
    )


def _make_tile_verifier(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def verify_tile(tile: pa.Table) -> pa.Table:
        """Compare a tile's query and base vectors, and return link counts and component roots.

        Only base vectors have non-null ``cells``. A base vector that also probes the query's home cell
        counts the link there, so its count is not incremented here.
        """
        vectors = _to_matrix(tile["vector"])
        copies = tile["copies"].to_numpy()
        query_rows = np.flatnonzero(tile["visits"])
        base_rows = np.flatnonzero(tile["cells"].is_valid())
        is_match = (
            _cosine_similarities(vectors[query_rows], vectors[base_rows]) >= threshold
        )
        is_match &= query_rows[:, None] != base_rows
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        if is_match.any():
            home_cells, home_idx = np.unique(
                tile["home"].to_numpy()[query_rows], return_inverse=True
            )
            probed_cells = _to_matrix(tile["cells"].drop_null())
            is_mutual = np.array(
                [(probed_cells == cell).any(axis=1) for cell in home_cells]
            )[home_idx]
            link_counts[query_rows] += is_match @ copies[base_rows]
            link_counts[base_rows] += copies[query_rows] @ (is_match & ~is_mutual)
            query_idx, base_idx = np.nonzero(is_match)
            roots = union_components(roots, query_rows[query_idx], base_rows[base_idx])
        result = pa.table(
            {
                "vertex": tile["vertex"],
                "root": tile["vertex"].take(roots),
                "links": link_counts,
            }
        )
        return result.filter((link_counts > 0) | (roots != np.arange(len(tile))))

    return verify_tile


def _count_neighbors(
    vectors: pa.ListArray, queries: pa.ListArray, threshold: float
) -> pa.Array:
    counts = np.zeros(len(vectors), np.int64)
    dims = list_lengths(vectors)
    for dim in np.intersect1d(dims, list_lengths(queries)):
        query_matrix = _to_matrix(queries.filter(list_lengths(queries) == dim))
        rows = np.flatnonzero(dims == dim)
        for batch in np.array_split(rows, len(rows) // TILE_ROWS + 1):
            counts[batch] = (
                _cosine_similarities(_to_matrix(vectors.take(batch)), query_matrix)
                >= threshold
            ).sum(axis=1)
    return pa.array(counts)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
