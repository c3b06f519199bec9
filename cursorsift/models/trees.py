"""Read the trees of a saved ensemble into a DataFrame.

MLlib saves a forest as Parquet, one row per node, with each tree's nodes numbered in pre-order.
"""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.functions.arrays import last
from cursorsift.models.boosting import BoostedTrees
from cursorsift.models.presets import Preset
from cursorsift.operators.columns import summarize
from cursorsift.sources.tables import small_table

STRUCTURE_COLUMNS = (
    "tree",
    "node",
    "depth",
    "feature",
    "split_value",
    "left_node",
    "right_node",
    "n_rows",
)

_BOOSTED_NODES_SCHEMA = (
    "tree int, node bigint, depth int, feature string, split_value double, left_node bigint, "
    "right_node bigint, n_rows bigint, leaf_value double"
)
_NO_CHILD = -1


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per node of the forest in ``folder``. Tree IDs start at 1, node IDs at 0.

    A split sends rows whose ``feature`` is at most ``split_value`` to ``left_node``. The output has
    ``STRUCTURE_COLUMNS``, the node's ``value`` and its decision path ``trail``, which holds the
    feature and value of each node from the root to that node.
    """
    preset = Preset.load(spark, folder)
    names = ", ".join(f"'{name}'" for name in preset.features)
    node_expr = f"""struct(
        id AS node,
        if(leftChild = {_NO_CHILD}, NULL, get(array({names}), split.featureIndex)) AS feature,
        get(split.leftCategoriesOrThreshold, 0) AS split_value,
        nullif(leftChild, {_NO_CHILD}) AS left_node,
        nullif(rightChild, {_NO_CHILD}) AS right_node,
        rawCount AS n_rows,
        prediction AS value
    )"""
    raw_df = spark.read.parquet(f"{folder}/ensemble/data")
    trees_df = summarize(
        raw_df.selectExpr("treeID + 1 AS tree", "nodeData.*"),
        ["tree"],
        nodes=f"sort_array(collect_list({node_expr}))",
    )
    # In pre-order, a descendant is in the right subtree if its ID is at least the right child's.
    current = last("so_far")
    next_node = f"nodes[if(goal.node < {current}.right_node, {current}.left_node, {current}.right_node)]"
    path_expr = f"""aggregate(
        sequence(0, {preset.max_depth}),
        array(nodes[0]),
        (so_far, level) -> if({current}.node = goal.node, so_far, so_far || array({next_node}))
    )"""
    # Build the paths before exploding, to avoid copying the whole tree into each node's row.
    paths_df = trees_df.selectExpr(
        "tree", f"explode(transform(nodes, goal -> {path_expr})) AS trail"
    )
    return paths_df.selectExpr("*", f"inline(array({last('trail')}))").selectExpr(
        "tree",
        "bigint(node) AS node",
        "size(trail) - 1 AS depth",
        "feature",
        "split_value",
        "bigint(left_node) AS left_node",
        "bigint(right_node) AS right_node",
        "n_rows",
        "value",
        "trail",
    )


def tree_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return a saved detector's nodes with all the columns needed to score a record manually.

    Forest nodes have the ``mean_label`` of their bootstrap sample, averaged over a record's leaves.
    Boosted leaves have a ``leaf_value``, summed over a record's leaves to give its human log-odds.
    """
    preset = Preset.load(spark, folder)
    if preset.learner == "forest":
        return read_nodes(spark, folder).selectExpr(
            *STRUCTURE_COLUMNS, "value AS mean_label"
        )
    names_by_index = dict(enumerate(preset.features))
    rows = [
        (tree_id, node_id, depth, names_by_index.get(feature), *node_fields)
        for tree_id, tree in enumerate(
            BoostedTrees.load(spark, f"{folder}/ensemble").trees, 1
        )
        for node_id, (depth, feature, *node_fields, _) in enumerate(tree)
    ]
    return small_table(spark, rows, _BOOSTED_NODES_SCHEMA)
