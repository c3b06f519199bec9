"""Stochastic gradient boosting with deviance loss (Friedman 2002), using MLlib regression trees.

MLlib's built-in boosting gives its first tree full weight and has no minimum node size for splits.
MLlib is therefore only used to find each tree's splits. The boosting loop initializes predictions
to the class log-odds, prunes splits with too few rows, and sets each leaf to a Newton step scaled
by the learning rate before computing the next residuals.
"""

import json
import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exp, posexplode, unwrap_udt

from cursorsift.models.presets import Preset
from cursorsift.models.routing import (
    FlatTree,
    Node,
    Tree,
    to_feature_matrix,
    parse_trees,
)
from cursorsift.operators.columns import derive, summarize
from cursorsift.sources.storage import Folder, cached, materialize

_TREES_PER_CHECKPOINT = 10
_LEAST_CURVATURE = 1e-12


def _leaves(trees: Sequence[Tree], values: Column) -> Column:
    """Return the leaf index in each tree for the feature array ``values``.

    Trees are serialized as flat arrays. As literals in the query plan, they would be deserialized
    node by node in each of the hundreds of short tasks that fit a later tree on the routed rows.
    """
    flat_trees = [FlatTree.of(tree) for tree in trees]

    @arrow_udf("array<int>")
    def predict_leaves(features: pa.Array) -> pa.Array:
        matrix = to_feature_matrix(features)
        leaf_ids = np.column_stack([tree.leaves(matrix) for tree in flat_trees]).ravel()
        return pa.FixedSizeListArray.from_arrays(leaf_ids, len(flat_trees)).cast(
            pa.list_(pa.int32())
        )

    return predict_leaves(values)


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble whose leaves sum to the log-odds of label 1. The first tree includes the prior."""

    trees: Sequence[Tree]
    n_features: int

    def probability(self, values: str) -> Column:
        """Return the probability of label 1 for the feature array column ``values``."""
        flat_trees = [FlatTree.of(tree) for tree in self.trees]

        @arrow_udf("double")
        def predict_margin(features: pa.Array) -> pa.Array:
            matrix = to_feature_matrix(features)
            return pa.array(sum(tree.value[tree.leaves(matrix)] for tree in flat_trees))

        return 1 / (1 + exp(-predict_margin(values)))

    def loss_curve(self, rows: DataFrame, values: str) -> list[float]:
        """Return the mean log loss against ``label`` after each boosting iteration."""
        flat_trees = [FlatTree.of(tree) for tree in self.trees]

        @arrow_udf("array<double>")
        def staged_margins(features: pa.Array) -> pa.Array:
            matrix = to_feature_matrix(features)
            steps = np.column_stack(
                [tree.value[tree.leaves(matrix)] for tree in flat_trees]
            )
            margins = pa.FixedSizeListArray.from_arrays(
                steps.cumsum(axis=1).ravel(), len(flat_trees)
            )
            return margins.cast(pa.list_(pa.float64()))

        staged_df = rows.select(
            "label", posexplode(staged_margins(values)).alias("n", "margin")
        )
        loss_df = summarize(
            staged_df, ["n"], loss="avg(log1p(exp((1 - 2 * label) * margin)))"
        )
        return [loss for _, loss in sorted(loss_df.collect())]

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total squared-error reduction across splits."""
        splits = [
            node for tree in self.trees for node in tree if node.feature is not None
        ]
        gains = np.zeros(self.n_features)
        for node in splits:
            gains[node.feature] += node.gain
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees as JSON in ``folder``."""
        Folder(spark, folder).write_json("trees.json", vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        """Load the trees saved in ``folder``."""
        payload = Folder(spark, folder).read_json("trees.json")
        trees = [[Node(*node) for node in tree] for tree in payload["trees"]]
        return cls(trees, payload["n_features"])


def _finalize_tree(
    raw_tree: Tree, leaf_stats: Mapping[int, list], preset: Preset, prior: float
) -> list[Node]:
    """Prune small splits and set leaf values from per-leaf counts and residual and Hessian sums."""
    stats = np.zeros((len(raw_tree), 3))
    for node_id, node in reversed(list(enumerate(raw_tree))):
        is_leaf = node.feature is None
        stats[node_id] = (
            leaf_stats.get(node_id, 0)
            if is_leaf
            else stats[node.left] + stats[node.right]
        )
    explained = stats[:, 1] ** 2 / np.maximum(stats[:, 0], 1)

    def build_subtree(old_id: int, new_id: int) -> list[Node]:
        node, (n_rows, residual, hessian) = raw_tree[old_id], stats[old_id].tolist()
        if node.feature is None or n_rows < preset.min_split_rows:
            step = preset.learning_rate * residual / max(hessian, _LEAST_CURVATURE)
            return [Node(node.depth, n_rows=int(n_rows), leaf_value=prior + step)]
        left = build_subtree(node.left, new_id + 1)
        right = build_subtree(node.right, new_id + 1 + len(left))
        gain = max(
            float(explained[node.left] + explained[node.right] - explained[old_id]), 0.0
        )
        root = node._replace(
            left=new_id + 1, right=new_id + 1 + len(left), n_rows=int(n_rows), gain=gain
        )
        return [root, *left, *right]

    return build_subtree(0, 0)


def _leaf_value_expr(raw_tree: Tree, pruned_tree: Tree, leaf_col: str) -> str:
    """Build a SQL expression mapping a ``raw_tree`` leaf index to its value in ``pruned_tree``."""
    pruned_ids = [0] * len(raw_tree)
    for node_id, node in enumerate(raw_tree):
        if node.feature is not None:
            pruned_id = pruned_ids[node_id]
            pruned_ids[node.left] = pruned_tree[pruned_id].left or pruned_id
            pruned_ids[node.right] = pruned_tree[pruned_id].right or pruned_id
    values_json = json.dumps(
        [pruned_tree[pruned_id].leaf_value for pruned_id in pruned_ids]
    )
    return f"from_json('{values_json}', 'array<double>')[{leaf_col}]"


def fit_boosted_trees(
    rows: DataFrame, preset: Preset, learner: RandomForestRegressor
) -> BoostedTrees:
    """Fit ``preset`` on (traj_id, label, values) rows, preserving partitioning and row order.

    ``learner`` holds the parameters for a single tree. It is a one-tree forest because only forests
    support per-split feature subsampling. Each row traverses each tree once, and its leaf index is
    used both to compute the leaf values and to update its margin.
    """
    learner = learner.copy().setParams(
        featuresCol="vector",
        labelCol="residual",
        numTrees=1,
        bootstrap=False,
        subsamplingRate=1.0,
    )
    n_rows, base_rate, n_features = rows.selectExpr(
        "count(*)", "avg(label)", "max(size(values))"
    ).first()
    base_rate = min(max(base_rate, 1e-9), 1 - 1e-9)
    prior = math.log(base_rate / (1 - base_rate))

    trees = []
    vector = array_to_vector("values").alias("vector")
    values = unwrap_udt("vector")["values"]
    rows = derive(rows.select("traj_id", "label", vector), margin="0D")
    with ExitStack() as cache_stack:
        for iteration in range(preset.trees):
            if iteration % _TREES_PER_CHECKPOINT == 0:
                rows = materialize(rows)
            sample_key = (
                f"(xxhash64(traj_id, {preset.seed}, {iteration}) >>> 11) / {2**53}D"
            )
            is_sampled = f"{sample_key} < {preset.row_share}D"
            p = f"(1 / (1 + exp(-({'margin' if trees else f'{prior!r}D'}))))"
            raw_tree = [Node(depth=0)]
            if n_rows >= preset.min_split_rows:
                residuals_df = rows.where(is_sampled).selectExpr(
                    "vector", f"label - {p} AS residual"
                )
                model = learner.setSeed(preset.seed + iteration).fit(residuals_df)
                (raw_tree,) = parse_trees(model.toDebugString, 1)

            routed_df = rows.withColumn("leaf", _leaves([raw_tree], values)[0])
            aggs = {
                "n": "count(*)",
                "r": f"sum(label - {p})",
                "c": f"sum({p} * (1 - {p}))",
            }
            # Unpersist the previous iteration's cache only after this one has been built from it.
            with cache_stack.pop_all():
                cache_stack.enter_context(cached(routed_df))
                stats_rows = summarize(
                    routed_df.where(is_sampled), ["leaf"], **aggs
                ).collect()
            leaf_stats = {leaf: totals for leaf, *totals in stats_rows}
            trees.append(
                _finalize_tree(raw_tree, leaf_stats, preset, 0.0 if trees else prior)
            )
            margin_expr = (
                f"margin + {_leaf_value_expr(raw_tree, trees[-1], 'leaf')} AS margin"
            )
            rows = routed_df.selectExpr("traj_id", "label", "vector", margin_expr)
    return BoostedTrees(trees, n_features)
