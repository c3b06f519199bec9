"""Flat-array representation of fitted trees for vectorized batch traversal."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Node(NamedTuple):
    """A node of a tree stored in pre-order. ``feature`` is ``None`` for leaves."""

    depth: int
    feature: int | None = None
    split_value: float | None = None
    left: int | None = None
    right: int | None = None
    n_rows: int = 0
    leaf_value: float | None = None
    gain: float = 0.0


Tree = Sequence[Node]


def _parse_subtree(
    matches: Iterator[re.Match], root_id: int = 0, depth: int = 0
) -> list[Node]:
    """Parse the next subtree of an MLlib debug string, numbering its nodes from ``root_id``."""
    feature, split_value, prediction = next(matches).groups()
    if feature is None:
        return [Node(depth, leaf_value=float(prediction))]
    left = _parse_subtree(matches, root_id + 1, depth + 1)
    right = _parse_subtree(matches, root_id + 1 + len(left), depth + 1)
    root = Node(
        depth, int(feature), float(split_value), root_id + 1, root_id + 1 + len(left)
    )
    return [root, *left, *right]


def parse_trees(debug_string: str, n_trees: int) -> Iterator[Tree]:
    """Parse the splits and leaf values of ``n_trees`` trees from a forest's ``toDebugString``."""
    matches = _DEBUG_NODE_PATTERN.finditer(debug_string)
    return (_parse_subtree(matches) for _ in range(n_trees))


def to_feature_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length feature arrays to a matrix with one row per array."""
    return values.flatten().to_numpy().reshape(len(values), -1 if len(values) else 0)


class FlatTree(NamedTuple):
    """A tree stored as parallel arrays indexed by node.

    Leaves point to themselves, so every traversal can safely run for ``depth`` steps.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, tree: Tree) -> "FlatTree":
        """Flatten a tree into arrays."""
        return cls(
            np.array([node.feature or 0 for node in tree]),
            np.array([node.split_value or 0.0 for node in tree]),
            np.array([node.left or node_id for node_id, node in enumerate(tree)]),
            np.array([node.right or node_id for node_id, node in enumerate(tree)]),
            np.array([node.leaf_value or 0.0 for node in tree]),
            max(node.depth for node in tree),
        )

    def step(self, nodes: np.ndarray, feature_values: np.ndarray) -> np.ndarray:
        """Return the child selected at each node, given the value of its split feature."""
        return np.where(
            feature_values <= self.cut[nodes], self.low[nodes], self.high[nodes]
        )

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of the feature matrix."""
        rows = np.arange(len(matrix))
        nodes = np.zeros(len(matrix), np.int64)
        for _ in range(self.depth):
            nodes = self.step(nodes, matrix[rows, self.feature[nodes]])
        return nodes
