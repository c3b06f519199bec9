"""Small ensemble presets for fast tests, and pure-Python helpers for validating tree tables."""

from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import Row

from cursorsift.models.presets import BOOSTED, FOREST, Preset

SMALL_BOOSTED = replace(BOOSTED, trees=4)
SMALL_FOREST = replace(FOREST, trees=10, max_depth=6)

Trees = Mapping[int, Mapping[int, Row]]


def group_by_tree(nodes: list[Row]) -> Trees:
    """Index the rows of a tree table by tree ID and node ID."""
    trees = {}
    for node in nodes:
        assert node.node not in trees.setdefault(node.tree, {})
        trees[node.tree][node.node] = node
    return trees


def decision_paths(trees: Trees, features: Mapping) -> Iterator[list[Row]]:
    """Yield each tree's root-to-leaf decision path for a row of features."""
    for nodes in trees.values():
        path = [nodes[0]]
        while (node := path[-1]).feature is not None:
            goes_left = (features[node.feature] or 0) <= node.split_value
            path.append(nodes[node.left_node if goes_left else node.right_node])
        yield path


def assert_valid_trees(trees: Trees, preset: Preset) -> None:
    """Assert that each node is reached once, row counts are consistent, and preset limits hold."""
    assert sorted(trees) == list(range(1, preset.trees + 1))
    for nodes in trees.values():
        reachable_ids = [0]
        for node in nodes.values():
            assert (
                node.depth <= preset.max_depth and node.n_rows >= preset.min_leaf_rows
            )
            if node.feature is None:
                assert (node.split_value, node.left_node, node.right_node) == (
                    None,
                    None,
                    None,
                )
                continue
            left = nodes[node.left_node]
            right = nodes[node.right_node]
            reachable_ids += [left.node, right.node]
            assert node.feature in preset.features
            assert left.depth == right.depth == node.depth + 1
            assert left.n_rows + right.n_rows == node.n_rows >= preset.min_split_rows
        assert sorted(reachable_ids) == sorted(nodes) and nodes[0].depth == 0
