"""A vantage-point tree over 64-bit fingerprints under Hamming distance (Yianilos 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_CANDIDATES = 8


class _Split(NamedTuple):
    vantage: np.uint64
    boundary: int
    inside: "_Split | int"
    outside: "_Split | int"


class VantageTree:
    """Partitions the fingerprint space into leaves of at most ``leaf_size`` points.

    ``points`` must be distinct. ``cells`` holds the indices of the points in each leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.cells: list[np.ndarray] = []
        self._root = self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(
        self, points: np.ndarray, indices: np.ndarray, leaf_size: int
    ) -> _Split | int:
        if len(indices) <= leaf_size:
            self.cells.append(indices)
            return len(self.cells) - 1
        subset = points[indices]
        # Pick the candidate with the highest distance variance: fewer points lie near the boundary.
        candidates = subset[:: max(1, len(subset) // _CANDIDATES)]
        variances = np.bitwise_count(
            candidates[:, None] ^ subset[:: max(1, len(subset) // 256)]
        ).var(axis=1)
        vantage = candidates[variances.argmax()]

        distances = np.bitwise_count(subset ^ vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        boundary = int(np.abs(2 * cumulative_counts - len(subset)).argmin())
        inside = self._grow(points, indices[distances <= boundary], leaf_size)
        outside = self._grow(points, indices[distances > boundary], leaf_size)
        return _Split(vantage, boundary, inside, outside)

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf index, query indices) for leaves that may hold a match within ``radius``.

        By the triangle inequality, the distances from a vantage point to a query and to its match
        differ by at most ``radius``, so all other branches are pruned. At radius 0, each query
        maps to exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distances = np.bitwise_count(queries[query_indices] ^ node.vantage)
            stack.append(
                (node.outside, query_indices[distances > node.boundary - radius])
            )
            stack.append(
                (node.inside, query_indices[distances <= node.boundary + radius])
            )
