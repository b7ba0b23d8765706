"""Task-local union-find that reduces the edges found by a task to at most one per node."""

from __future__ import annotations

import numpy as np


class UnionFind:
    """Vectorized union-find over indices 0 to ``size - 1`` that merges arrays of edges at once."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """Return the smallest id in each element's connected component."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self.roots, ids)
        return min_ids[self.roots]
