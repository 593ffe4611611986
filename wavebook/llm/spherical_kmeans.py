"""Spherical k-means on a sample, and calibration of the cell overlap that co-locates similar pairs.

These helpers run inside tasks; :mod:`wavebook.llm.vector_cells` distributes the work.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ITERATIONS = 5
CALIBRATION_PAIRS = 4096

_SCORES_PER_CHUNK = 1 << 20
_EPSILON = 1e-9


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix.

    Each row is scaled by a power of two so that squaring cannot overflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents, out=matrix)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices whose dot products with ``n_columns`` vectors fit in a few megabytes."""
    chunk_size = max(1, _SCORES_PER_CHUNK // max(n_columns, 1))
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


def fit_centroids(sample: np.ndarray, n_cells: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids to shuffled unit vectors using Lloyd's algorithm.

    Initial centroids with a cosine similarity of at least ``max_cosine`` to an earlier one are
    skipped, so that a cluster of near-duplicates forms a single cell.
    """
    seeds = sample[:n_cells]
    centroids = seeds[~np.tril(seeds @ seeds.T >= max_cosine, -1).any(axis=1)]
    for _ in range(ITERATIONS):
        cell_sums = np.zeros_like(centroids)
        for rows in iter_row_chunks(len(sample), max(centroids.shape)):
            assignments = (sample[rows] @ centroids.T).argmax(axis=1)
            cell_sums += (assignments == np.arange(len(centroids))[:, None]) @ sample[
                rows
            ]
        is_nonzero = cell_sums.any(axis=1)
        centroids[is_nonzero] = l2_normalize(cell_sums[is_nonzero])
    return centroids


def iter_boundary_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each unit vector's distance to the hyperplane between its cell and every other cell.

    Results are yielded in row chunks. The distance is zero for the vector's own cell, and is a
    lower bound on its distance to any point in the other cell.
    """
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, _EPSILON))
    for rows in iter_row_chunks(len(vectors), len(centroids)):
        scores = vectors[rows] @ centroids.T
        yield (scores.max(axis=1, keepdims=True) - scores) / centroid_distances[
            scores.argmax(axis=1)
        ]


def compute_exact_margin(min_cosine: float) -> float:
    """Return the margin for full recall: half the chord length of a pair at the threshold.

    With this margin, both vectors are assigned to the cell that contains their midpoint.
    """
    return math.sqrt((1 - min_cosine) / 2 + _EPSILON)


def calibrate_margin(
    held_out: np.ndarray, centroids: np.ndarray, min_cosine: float, recall: float
) -> float:
    """Return the smallest margin at which a ``recall`` fraction of similar pairs share a cell.

    The target must be met on two sets of pairs built from held-out vectors. The first pairs each
    vector with its farthest exact neighbour. Since those may be scarce, the second pairs vectors
    with copies perturbed exactly to the threshold, along directions in which the data varies.
    """
    if recall >= 1:
        return compute_exact_margin(min_cosine)
    margins = []
    for pairs in (
        _find_farthest_neighbours(held_out, min_cosine),
        _make_perturbed_pairs(held_out, min_cosine),
    ):
        distances = zip(
            *(iter_boundary_distances(vectors, centroids) for vectors in pairs)
        )
        if required_margins := [
            np.maximum(left, right).min(axis=1) for left, right in distances
        ]:
            margins.append(
                np.quantile(np.concatenate(required_margins), recall, method="higher")
            )
    return min(max(margins, default=1) + _EPSILON, compute_exact_margin(min_cosine))


def _find_farthest_neighbours(
    vectors: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.arange(len(vectors))
    neighbours = indices.copy()
    for rows in iter_row_chunks(len(vectors), len(vectors)):
        cosines = vectors[rows] @ vectors.T
        cosines[cosines < min_cosine - _EPSILON] = np.inf
        neighbours[rows] = cosines.argmin(axis=1)
    return vectors[neighbours != indices], vectors[neighbours[neighbours != indices]]


def _make_perturbed_pairs(
    vectors: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.random.default_rng(0).integers(
        len(vectors), size=(3, CALIBRATION_PAIRS)
    )
    anchors = vectors[indices[0]]
    directions = vectors[indices[1]] - vectors[indices[2]]
    directions -= anchors * np.sum(directions * anchors, axis=1, keepdims=True)
    is_nonzero = np.linalg.norm(directions, axis=1) > _EPSILON
    anchors = anchors[is_nonzero]
    directions = l2_normalize(directions[is_nonzero])
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions
