"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases.
"""

from pyspark.sql import DataFrame

from cursorsift.operators.columns import summarize
from cursorsift.operators.skew import with_group_totals
from cursorsift.sources.storage import materialize

_EDGES_PER_FILE = 2_000_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], "other", hub=("min", "least(node, other)")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        neighbours.where("other > node")
        .selectExpr("other AS node", "hub AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    neighbours = _with_min_neighbour(edges)
    return neighbours.selectExpr(
        "if(other = hub, node, other) AS node", "hub AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    degrees = summarize(
        _symmetrize_edges(edges),
        ["node"],
        lesser="any(other < node)",
        degree="count(*)",
    )
    return degrees.where("lesser AND degree > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in a (node, other) edge list, ignoring self-loops.

    Each component is identified by its smallest node.
    """
    canonical_edges = input_edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(canonical_edges.distinct())
    # The edge count never increases, so this file count is enough for every iteration.
    n_files = edges.count() // _EDGES_PER_FILE + 1
    while not _is_star_forest(edges):
        contracted = _small_star(_large_star(edges))
        edges = materialize(contracted.coalesce(n_files))
    return edges.selectExpr(
        "explode(array(node, other)) AS node", "other AS component"
    ).distinct()
