"""Model explainability: feature contributions, partial dependence and permutation importance."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cursorsift.functions.arrays import map_adjacent_pairs, total
from cursorsift.functions.metrics import f_score
from cursorsift.models.detector import Detector
from cursorsift.models.routing import FlatTree, to_feature_matrix
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.evaluation import CLASS_COUNTS, FLAGGED_COUNTS
from cursorsift.operators.features import (
    FAMILIES,
    FAMILY_OF,
    extract_features,
    unpivot_features,
    zero_filled_array,
)
from cursorsift.operators.ordering import value_distribution
from cursorsift.sources.tables import small_table

PERCENTILES = (5, 25, 50, 75, 95)

# Permute features within random groups of about this size, so no single task processes all rows.
_PERMUTATION_GROUP_SIZE = 1000

# Sum scores as fixed-point integers so that means do not depend on summation order.
_SCORE_SCALE = 10**15
_VARIANT_BATCH_ROWS = 1024


def _feature_families(detector: Detector) -> list[str]:
    return list(dict.fromkeys(FAMILY_OF[name] for name in detector.preset.features))


def _leaf_contributions(
    nodes_df: DataFrame, families: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Compute each feature family's contribution to the root-to-leaf value change, per leaf."""
    delta_expr = (
        "struct(earlier.feature AS feature, later.value - earlier.value AS change)"
    )
    leaves_df = derive(
        nodes_df.where("feature IS NULL"), moves=map_adjacent_pairs("trail", delta_expr)
    )

    def contribution_expr(names: tuple[str, ...]) -> str:
        return total(
            "moves", f"if(e.feature IN ({', '.join(map(repr, names))}), e.change, 0D)"
        )

    return leaves_df.selectExpr(
        "tree",
        "node",
        "value AS human_score",
        "trail[0].value AS base_score",
        *(
            f"{contribution_expr(names)} AS {column}"
            for column, names in families.items()
        ),
    )


def explain_verdicts(
    attempts_df: DataFrame, forest: Detector, nodes_df: DataFrame
) -> DataFrame:
    """Decompose each score into a shared ``base_score`` plus one contribution per feature family.

    Along a decision path, each change in mean label is attributed to the split feature's family.
    This depends only on the leaf, so contributions are precomputed per leaf of ``nodes_df`` (the
    forest's ``read_nodes`` output) and summed within each attempt's row. The broadcast lookup table
    is smaller than the forest every task already holds, and does not grow with the input.
    """
    if forest.preset.learner != "forest":
        raise ValueError("only a forest's score is a mean of node values")
    families = {
        f"from_{family}": FAMILIES[family] for family in _feature_families(forest)
    }
    leaves_pdf = (
        _leaf_contributions(nodes_df, families).toPandas().sort_values(["tree", "node"])
    )
    columns = list(leaves_pdf.columns[2:])
    _, tree_offsets = np.unique(leaves_pdf.tree, return_index=True)
    contributions_bc = attempts_df.sparkSession.sparkContext.broadcast(
        leaves_pdf[columns].to_numpy()
    )

    @arrow_udf(", ".join(f"{name} double" for name in columns))
    def average_contributions(leaf_ids: pa.Array) -> pa.Array:
        indices = (
            leaf_ids.flatten().to_numpy().reshape(len(leaf_ids), -1) + tree_offsets
        )
        means = sum(contributions_bc.value[leaf_idx] for leaf_idx in indices.T) / len(
            tree_offsets
        )
        return pa.StructArray.from_arrays(list(means.T), columns)

    features = extract_features(
        attempts_df, forest.preset.features, ["traj_id"], batched=True
    )
    explained_df = forest.add_leaves(features, "leaves").withColumn(
        "credits", average_contributions("leaves")
    )
    return explained_df.select("traj_id", "credits.*")


def _percentile_values(
    features: DataFrame, names: tuple[str, ...], percentiles: tuple[int, ...]
) -> list:
    """Return exact nearest-rank percentiles as (feature, pct, value) rows, treating null as 0."""
    values_df = unpivot_features(features, names, []).selectExpr(
        "feature", "nvl(value, 0) + 0 AS value"
    )
    counts_df = value_distribution(values_df, ["feature"], "value")
    candidates_df = derive(
        counts_df, pct=f"explode(array({', '.join(map(str, percentiles))}))"
    )
    contains_rank = "(n_total * pct + 99) div 100 BETWEEN n_so_far - n + 1 AND n_so_far"
    return sorted(
        candidates_df.where(contains_rank).select("feature", "pct", "value").collect()
    )


def _variant_leaf_values(
    tree: FlatTree, matrix: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Return each row's leaf values with feature ``f`` set to each value in ``grid[f]``.

    The last column is for the unmodified row. A variant shares its row's decision path until it
    diverges at a split on its feature. Only diverging variants are traversed, from that split on.
    """
    n_points = grid.shape[1]
    children = tree.step(np.arange(len(tree.cut))[:, None], grid[tree.feature])
    rows = np.arange(len(matrix))
    nodes = np.zeros(len(matrix), np.int64)
    cells = matrix.ravel()
    diverged = np.zeros((matrix.size, n_points), bool)
    divergences = [np.empty((3, 0), np.int64)]
    for _ in range(tree.depth):
        features = tree.feature[nodes]
        variant_nodes = children.take(nodes, axis=0)
        cell_idx = rows * len(grid) + features
        nodes = tree.step(nodes, cells[cell_idx])
        row, point = np.nonzero(
            (variant_nodes != nodes[:, None]) & ~diverged.take(cell_idx, axis=0)
        )
        diverged[cell_idx[row], point] = True
        divergences.append(
            np.array([row, features[row] * n_points + point, variant_nodes[row, point]])
        )

    leaf_values = np.repeat(tree.value[nodes], grid.size + 1).reshape(len(matrix), -1)
    row, variant, nodes = np.concatenate(divergences, axis=1)
    offsets = row * len(grid)
    varied_features = variant // n_points
    overrides = grid.ravel()[variant]
    # Variants are ordered by divergence depth, so earlier ones have more levels left to traverse.
    for end in np.cumsum([level.shape[1] for level in divergences[1:-1]])[::-1]:
        features = tree.feature[nodes[:end]]
        inputs = np.where(
            features == varied_features[:end],
            overrides[:end],
            cells[offsets[:end] + features],
        )
        nodes[:end] = tree.step(nodes[:end], inputs)
    leaf_values[row, variant] = tree.value[nodes]
    return leaf_values


def _variant_totals(
    features: DataFrame, detector: Detector, grid: np.ndarray
) -> DataFrame:
    """Return partial row counts, scaled score sums and flagged counts per variant.

    Variants are numbered as in ``_variant_leaf_values``.
    """
    trees_bc = features.sparkSession.sparkContext.broadcast(detector.flat_trees())
    is_forest = detector.preset.learner == "forest"
    threshold = detector.preset.threshold

    def aggregate_batch(matrix: np.ndarray) -> pa.RecordBatch:
        sums = np.zeros((len(matrix), grid.size + 1))
        for tree in trees_bc.value:
            sums += _variant_leaf_values(tree, matrix, grid)
        scores = sums / len(trees_bc.value) if is_forest else 1 / (1 + np.exp(-sums))
        return pa.record_batch(
            {
                "variant": np.arange(grid.size + 1),
                "n": np.full(grid.size + 1, len(matrix)),
                "units": np.rint(scores * _SCORE_SCALE).astype(np.int64).sum(axis=0),
                "flagged": (scores < threshold).sum(axis=0),
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VARIANT_BATCH_ROWS):
                yield aggregate_batch(
                    to_feature_matrix(batch["own"].slice(start, _VARIANT_BATCH_ROWS))
                )

    values_df = features.selectExpr(
        f"{zero_filled_array(detector.preset.features)} AS own"
    )
    return values_df.mapInArrow(
        score_partition, "variant bigint, n bigint, units bigint, flagged bigint"
    )


def partial_dependence(
    features: DataFrame, detector: Detector, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute the mean score and flag rate with each feature in turn fixed at each percentile.

    ``base_score`` is the mean score of the unmodified rows. All variants of a row are scored in the
    task that reads it, so only partial aggregates are shuffled. See Friedman (2001).
    """
    names = detector.preset.features
    pct_rows = _percentile_values(features, names, percentiles)
    value_by_variant = {(name, pct): value for name, pct, value in pct_rows}
    variants = [(name, pct) for name in names for pct in percentiles]
    grid = np.reshape(
        [value_by_variant[variant] for variant in variants], (len(names), -1)
    )
    means_df = summarize(
        _variant_totals(features, detector, grid),
        ["variant"],
        mean_score=f"double(sum(CAST(units AS decimal(19, 0)))) / {_SCORE_SCALE}D / sum(n)",
        flag_share="sum(flagged) / sum(n)",
    )
    *variant_effects, (base_score, _) = (
        effect for _, *effect in sorted(means_df.collect())
    )
    effects = dict(zip(variants, variant_effects))
    return small_table(
        features.sparkSession,
        [
            (name, pct, value, *effects[name, pct], base_score)
            for name, pct, value in pct_rows
        ],
        "feature string, pct int, feature_value double, mean_score double, flag_share double, "
        "base_score double",
    )


def family_importance(holdout_df: DataFrame, detector: Detector) -> DataFrame:
    """Compute the permutation importance of each feature family on holdout data.

    For each family, every row takes that family's values from another random row. Permuting the
    whole family at once stops correlated features from masking each other's importance. The
    ``none`` row holds the baseline Brier loss and score, with no features permuted.
    """
    names = detector.preset.features
    n_groups = max(holdout_df.count() // _PERMUTATION_GROUP_SIZE, 1)
    values_df = derive(
        holdout_df, draw="xxhash64(traj_id)", own=zero_filled_array(names)
    ).drop(*names)
    window = f"OVER (PARTITION BY pmod(draw, {n_groups}) ORDER BY draw)"
    paired_df = derive(
        values_df, other=f"coalesce(lead(own) {window}, first(own) {window})"
    )

    families = ", ".join(map(repr, ["none", *_feature_families(detector)]))
    permuted_df = derive(
        derive(paired_df, family=f"explode(array({families}))"),
        threshold=f"{detector.preset.threshold!r}D",
        **{
            n: f"if(family = '{FAMILY_OF[n]}', other[{i}], own[{i}])"
            for i, n in enumerate(names)
        },
    )
    counts_df = summarize(
        detector.add_score(permuted_df),
        ["family"],
        brier="avg(pow(human_score - label, 2))",
        **CLASS_COUNTS,
        **FLAGGED_COUNTS,
    )
    metrics_df = counts_df.selectExpr(
        "family", "brier", f"{f_score(fn='machines - tp')} AS score"
    )
    return derive(
        metrics_df,
        brier_increase="brier - max(if(family = 'none', brier, NULL)) OVER ()",
        score_drop="max(if(family = 'none', score, NULL)) OVER () - score",
    )
