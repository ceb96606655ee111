"""Inverted multi-index with one codebook per half of a vector. Each cell is a pair of centroids, one from each.

See Babenko and Lempitsky, "The inverted multi-index" (CVPR 2012).
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 12
_CALIBRATION_PAIRS = 4000
_VECTOR_BATCH_SIZE = 2048
_DEDUP_BATCH_SIZE = 256


class MultiIndex(NamedTuple):
    codebooks: list[np.ndarray]

    probes: int
    """Number of nearest cells to probe for each vector."""

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with its assigned (nearest) cell."""
        return np.hstack(
            [
                list(islice(self.traverse(batch), self.probes))
                for batch in _parts(vectors)
            ]
        ).T

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the next nearest cell of every vector, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, a cell is never nearer than the previous cell in its row.
        The priority queue therefore holds one cell per row, and popping a cell pushes its successor.
        """
        distances = list(
            map(
                _centroid_distances,
                _split_subvectors(normalize_vectors(vectors)),
                self.codebooks,
            )
        )
        row_ids, col_ids = (
            np.argsort(dists, axis=1, kind="stable") for dists in distances
        )
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        num_cols = col_ids.shape[1]
        queue = row_dists + col_dists[:, :1]
        cursors = np.zeros_like(row_ids)
        for step in range(row_ids.shape[1] * num_cols):
            row = queue[:, : step + 1].argmin(axis=1)
            yield row_ids[vector_idx, row] * num_cols + col_ids[
                vector_idx, cursors[vector_idx, row]
            ]
            cursors[vector_idx, row] += 1
            queue[vector_idx, row] = (
                row_dists[vector_idx, row]
                + col_dists[vector_idx, cursors[vector_idx, row]]
            )


def fit_index(
    sample: np.ndarray, centroids: int, threshold: float, target_recall: float
) -> MultiIndex:
    """Train k-means codebooks of size ``centroids``, then calibrate the probe count to ``target_recall``.

    Recall is measured on worst-case pairs: sampled vectors and synthetic neighbors whose cosine similarity
    is exactly ``threshold``. A pair is found once either vector probes the other's assigned cell. These
    vectors are held out from k-means, which would otherwise fit its centroids to them and inflate recall.
    """
    rng = np.random.default_rng(0)
    sample = rng.permutation(normalize_vectors(sample))
    holdout_size = min(len(sample) // 4, _CALIBRATION_PAIRS)
    train_vectors = _drop_near_duplicate_vectors(sample[holdout_size:], threshold)
    index = MultiIndex(
        [
            _fit_k_means(half, centroids, rng)
            for half in _split_subvectors(train_vectors)
        ],
        probes=0,
    )
    anchors = sample[np.arange(_CALIBRATION_PAIRS) % max(holdout_size, 1)]
    pairs = np.vstack([anchors, _generate_neighbors(anchors, threshold, rng)])
    neighbor_cells = np.roll(next(index.traverse(pairs)), _CALIBRATION_PAIRS)
    found = np.zeros(_CALIBRATION_PAIRS, bool)
    for cells in index.traverse(pairs):
        index = index._replace(probes=index.probes + 1)
        found |= (cells == neighbor_cells).reshape(2, -1).any(axis=0)
        if found.mean() >= target_recall:
            break
    return index


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to avoid overflow or underflow in its norm."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which doesn't affect the ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _drop_near_duplicate_vectors(
    unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Drop vectors that are near-duplicates of an earlier vector.

    A large cluster of near-duplicates would attract many centroids and span more cells than are probed.
    """
    vectors_f32 = unit_vectors.astype(np.float32)
    keep_masks = []
    for start in range(0, len(vectors_f32), _DEDUP_BATCH_SIZE):
        stop = start + _DEDUP_BATCH_SIZE
        is_similar = vectors_f32[start:stop] @ vectors_f32[:stop].T >= threshold
        keep_masks.append(~np.tril(is_similar, start - 1).any(axis=1))
    return unit_vectors[np.concatenate(keep_masks)]


def _fit_k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _centroid_distances(batch, centroids).argmin(axis=1)
                for batch in _parts(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _generate_neighbors(
    anchors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector by ``arccos(cosine)``: half towards another anchor, half in a random direction."""
    directions = rng.normal(size=anchors.shape)
    directions[::2] = rng.permutation(anchors)[::2] + 1e-6 * directions[::2]
    directions -= (directions * anchors).sum(axis=1, keepdims=True) * anchors
    return cosine * anchors + (1 - cosine**2) ** 0.5 * normalize_vectors(directions)
