"""Vectorized union-find, used to reduce the edges found by a task to one per node."""

import numpy as np


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left[i]`` with ``right[i]`` and return the smallest index in each node's component.

    ``roots`` is the same mapping before these edges are added; initialize it with ``np.arange(n)``.
    """
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots
