import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopfare.llm.embedding_dedup import link_embeddings, measure_recall
from hopfare.llm.multi_index import fit_index, normalize_vectors
from tests.llm.corpora import find_connected_components
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    conflicting_cols = [
        F.lit(0).alias(name) for name in ("vector", "vertex", "cell", "n_links", "kept")
    ]
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return df.select("*", *conflicting_cols)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_traversal_visits_all_cells_in_distance_order():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(200, 7)))
    index = fit_index(vectors, 5, 0.95, 0.9)
    centroids = np.array(
        [np.concatenate(codewords) for codewords in product(*index.codebooks)]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (np.column_stack(list(index.traverse(vectors))) == cells_by_distance).all()
    assert 1 <= index.probes < fit_index(vectors, 5, 0.95, 0.999).probes < 25


def test_large_codebooks_reach_target_recall_on_held_out_vectors():
    rng = np.random.default_rng(3)
    index = fit_index(rng.normal(size=(4000, 64)), 250, 0.95, 0.98)
    queries = normalize_vectors(rng.normal(size=(3000, 64)))
    query_cells = index.cells(queries)
    neighbor_cells = index.cells(make_vectors_at_cosine(queries, 0.95, rng))
    assert (
        (query_cells == neighbor_cells[:, :1]) | (neighbor_cells == query_cells[:, :1])
    ).any(axis=1).mean() > 0.965


def test_dense_near_duplicate_cluster_needs_few_probes():
    rng = np.random.default_rng(4)
    random_vectors = normalize_vectors(rng.normal(size=(4000, 64)))
    near_duplicates = make_vectors_at_cosine(random_vectors[[0] * 2000], 0.99, rng)
    index = fit_index(np.vstack([random_vectors, near_duplicates]), 64, 0.95, 0.98)
    cells = index.cells(near_duplicates[:300])
    is_probed = (cells[:, None] == cells[:, :1]).any(axis=2)
    assert index.probes < 25 and (is_probed | is_probed.T).mean() > 0.98


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.normal(size=(1000, 64)))
    above, below = (
        make_vectors_at_cosine(anchors, cosine, rng) for cosine in (0.9501, 0.9499)
    )
    vectors = np.vstack([anchors, 3 * above, below])
    input_df = embeddings(spark, enumerate(vectors.tolist()))
    linked_df = link_embeddings(input_df)
    link_counts = np.array(
        [row.n_links for row in sorted(linked_df.collect())]
    ).reshape(3, -1)
    assert (
        (link_counts[0] == link_counts[1]).all()
        and link_counts.max() == 1
        and not link_counts[2].any()
    )
    assert 0.95 < link_counts[0].mean() < 1
    assert measure_recall(input_df, linked_df, queries=3000) == pytest.approx(
        link_counts[0].mean()
    )


@pytest.mark.parametrize("rows_per_task", [10**6, 40])
def test_skewed_cell_matches_brute_force(spark, task_size, rows_per_task):
    task_size(rows_per_task)
    rng = np.random.default_rng(2)
    random_vectors = normalize_vectors(rng.normal(size=(200, 32)))
    near_duplicates = make_vectors_at_cosine(
        random_vectors[[0] * 100 + [1] * 5], 0.995, rng
    )
    vectors = np.vstack([random_vectors, near_duplicates, near_duplicates[[0] * 50]])
    is_similar = vectors @ vectors.T >= 0.95
    cluster_ids = [
        min(cluster)
        for cluster in find_connected_components(
            len(vectors), lambda a, b: is_similar[a, b]
        )
    ]
    assert_rows_equal(
        link_embeddings(embeddings(spark, enumerate(vectors.tolist()))),
        [
            (n, int(is_similar[n].sum()) - 1, cluster_id, n == cluster_id)
            for n, cluster_id in enumerate(cluster_ids)
        ],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    transitive_chain = [[math.cos(angle), math.sin(angle)] for angle in (0, 0.3, 0.6)]
    rows = [
        *enumerate(invalid_vectors),
        *zip([22, 21, 20], transitive_chain),
        (30, [0.0, -1e300]),
        (31, [0.0, -1e-300]),
        (None, [0.0, -2.0]),
        (40, [-1.0, 0.0]),
        (40, [-1.0, 0.0]),
        # A pair with a different dimension and a cosine similarity of exactly 19 / 20.
        (50, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (51, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (60, [5.0]),
    ]
    assert_rows_equal(
        link_embeddings(embeddings(spark, rows), target_recall=1),
        [
            *[(n, 0, n, True) for n in range(len(invalid_vectors))],
            *[(22, 1, 20, False), (21, 2, 20, False), (20, 1, 20, True)],
            *[(30, 2, 30, True), (31, 2, 30, False), (None, 2, 30, False)],
            *[(40, 1, 40, True)] * 2,
            *[(50, 1, 50, True), (51, 1, 50, False), (60, 0, 60, True)],
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_or_single_row_input_has_no_links(spark, rows):
    assert_rows_equal(
        link_embeddings(embeddings(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )
