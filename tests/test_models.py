"""Test model training, persistence, scoring and explanations with small ensembles on synthetic paths."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cursorsift.models import trees, validation
from cursorsift.models.detector import Detector, train
from cursorsift.models.explanation import (
    explain_verdicts,
    family_importance,
    partial_dependence,
)
from cursorsift.models.presets import BOOSTED, FOREST
from cursorsift.operators.features import FAMILY_OF
from cursorsift.sources.text import scan_unlabeled
from tests.builders import make_attempts, make_labeled_paths, record, steady_path
from tests.comparison import assert_same_rows, get_physical_plan, roc_area, tuples
from tests.small_models import (
    SMALL_BOOSTED,
    SMALL_FOREST,
    assert_valid_trees,
    group_by_tree,
    decision_paths,
)


@pytest.fixture(scope="module")
def attempts(spark):
    """Build attempts with about 10% label noise so that the trees grow deep."""
    paths, labels = make_labeled_paths(seed=1, count=400)
    noisy_labels = [
        1 - label if i % 11 == 0 else label for i, label in enumerate(labels)
    ]
    return make_attempts(
        spark, [*paths, [], [(1, 1, 1)], paths[0]], [*noisy_labels, 0, 1, None]
    )


@pytest.fixture(scope="module")
def table(attempts):
    return validation.build_training_table(attempts, SMALL_BOOSTED)


def train_and_save(spark, table, preset, model_dir) -> tuple[Detector, str]:
    detector = train(table, preset)
    detector.save(spark, str(model_dir))
    return detector, str(model_dir)


@pytest.fixture(scope="module")
def boosted(spark, table, tmp_path_factory):
    return train_and_save(
        spark, table, SMALL_BOOSTED, tmp_path_factory.mktemp("boosted")
    )


@pytest.fixture(scope="module")
def forest(spark, table, tmp_path_factory):
    return train_and_save(spark, table, SMALL_FOREST, tmp_path_factory.mktemp("forest"))


def test_preset_hyperparameters_are_passed_to_estimators(boosted, forest):
    gbdt = boosted[0].model
    random_forest = forest[0].model
    assert (BOOSTED.trees, BOOSTED.min_split_rows, FOREST.trees) == (50, 50, 100)
    assert (gbdt.n_features, BOOSTED.features_per_split) == (61, 15)
    assert (BOOSTED.learning_rate, BOOSTED.row_share) == (0.01, 0.7)
    assert (BOOSTED.max_depth, BOOSTED.min_leaf_rows) == (9, 4)
    assert (random_forest.numFeatures, random_forest.getFeatureSubsetStrategy()) == (
        42,
        "30",
    )
    assert (random_forest.getBootstrap(), random_forest.getSubsamplingRate()) == (
        True,
        1,
    )


def test_boosted_scores_match_manual_tree_traversal(spark, table, boosted):
    detector, model_dir = boosted
    nodes = group_by_tree(trees.tree_table(spark, model_dir).collect())
    assert_valid_trees(nodes, SMALL_BOOSTED)
    for row in detector.add_score(table).collect():
        log_odds = sum(
            node_path[-1].leaf_value for node_path in decision_paths(nodes, row)
        )
        assert row.human_score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_boosted_leaf_values_are_newton_steps_scaled_by_learning_rate(
    spark, table, tmp_path
):
    preset = replace(
        SMALL_BOOSTED, trees=12, max_depth=2, row_share=1.0, learning_rate=0.3
    )
    _, model_dir = train_and_save(spark, table, preset, tmp_path)
    nodes = group_by_tree(trees.tree_table(spark, model_dir).collect())
    rows = table.collect()
    labels = np.array([row.label for row in rows])
    prior = math.log(labels.mean() / (1 - labels.mean()))

    log_odds = np.full(len(rows), prior)
    for leaves in zip(
        *([node_path[-1] for node_path in decision_paths(nodes, row)] for row in rows)
    ):
        p = 1 / (1 + np.exp(-log_odds))
        leaf_ids = [leaf.node for leaf in leaves]
        residual_sums = np.bincount(leaf_ids, labels - p)[leaf_ids]
        hessian_sums = np.bincount(leaf_ids, p * (1 - p))[leaf_ids]
        steps = np.array(
            [leaf.leaf_value - (leaf.tree == 1) * prior for leaf in leaves]
        )
        assert steps == pytest.approx(0.3 * residual_sums / hessian_sums)
        assert [leaf.n_rows for leaf in leaves] == list(np.bincount(leaf_ids)[leaf_ids])
        log_odds += steps


def test_first_boosted_tree_is_not_overweighted(boosted):
    first_range, second_range = (
        np.ptp([node.leaf_value for node in tree if node.feature is None])
        for tree in boosted[0].model.trees[:2]
    )
    assert first_range < 2 * second_range


def test_partial_dependence_matches_manual_rescoring(spark, table, forest):
    detector, model_dir = forest
    nodes = group_by_tree(trees.tree_table(spark, model_dir).collect())
    rows = [row.asDict() for row in table.collect()]
    curves = partial_dependence(table, detector).collect()

    def score_rows(**overrides) -> np.ndarray:
        return np.mean(
            [
                [path[-1].mean_label for path in decision_paths(nodes, row | overrides)]
                for row in rows
            ],
            1,
        )

    assert len(curves) == 5 * 42 and curves[0].base_score == pytest.approx(
        score_rows().mean()
    )
    for point in (point for point in curves if point.feature in ("dt_std", "a_max")):
        sorted_values = sorted(row[point.feature] or 0 for row in rows)
        assert (
            point.feature_value
            == sorted_values[math.ceil(len(rows) * point.pct / 100) - 1]
        )
        expected = score_rows(**{point.feature: point.feature_value})
        assert point.mean_score == pytest.approx(expected.mean())
        assert point.flag_share == pytest.approx((expected < 0.87).mean())


def test_contributions_match_manual_forest_traversal(spark, attempts, table, forest):
    detector, model_dir = forest
    nodes = group_by_tree(trees.tree_table(spark, model_dir).collect())
    assert_valid_trees(nodes, SMALL_FOREST)
    explained = explain_verdicts(attempts, detector, trees.read_nodes(spark, model_dir))
    assert "Exchange" not in get_physical_plan(
        explained
    ) and "posexplode" not in get_physical_plan(explained)

    for row in explained.join(table, "traj_id").collect():
        expected = dict.fromkeys(explained.columns[1:], 0.0)
        for node_path in decision_paths(nodes, row):
            expected["base_score"] += node_path[0].mean_label
            expected["human_score"] += node_path[-1].mean_label
            for node, child in zip(node_path, node_path[1:]):
                expected[f"from_{FAMILY_OF[node.feature]}"] += (
                    child.mean_label - node.mean_label
                )
        actual = {name: row[name] * SMALL_FOREST.trees for name in expected}
        assert actual == pytest.approx(expected, abs=1e-9)


def test_only_predictive_feature_family_has_high_importance(table):
    relabeled = table.withColumn("label", expr("int(coalesce(dt_std, 0) > 1)"))
    preset = replace(SMALL_FOREST, features=("dt_std", "x_first"), features_per_split=2)
    train_df, holdout_df = validation.holdout_split(relabeled)
    importances = family_importance(holdout_df, train(train_df, preset))
    by_family = {row.family: row for row in importances.collect()}

    assert set(by_family) == {"none", "timing", "position"}
    assert by_family["none"].score > 90 and by_family["none"].score_drop == 0
    assert (
        by_family["timing"].brier_increase > 0.2 and by_family["timing"].score_drop > 40
    )
    assert abs(by_family["position"].brier_increase) < 0.02


@pytest.mark.parametrize("model", ["boosted", "forest"])
def test_detector_save_load_round_trip(spark, attempts, model, request):
    detector, model_dir = request.getfixturevalue(model)
    loaded = Detector.load(spark, model_dir)
    predictions = tuples(loaded.classify(attempts))
    assert loaded.preset == detector.preset
    assert predictions == tuples(detector.classify(attempts))
    assert predictions[-1][1:] == predictions[0][1:] and all(
        0 <= row[1] <= 1 for row in predictions
    )


def test_scoring_rejects_missing_or_unexpected_features(table, boosted, forest):
    with pytest.raises(ValueError, match="missing: v_max"):
        boosted[0].score(table.drop("v_max"))
    with pytest.raises(ValueError, match="not fitted on"):
        forest[0].score(table)


def test_training_requires_both_classes(table):
    with pytest.raises(ValueError, match="both labels"):
        train(table.where("label = 1"), SMALL_FOREST)


def test_training_is_independent_of_partitioning_and_row_order(table, forest):
    retrained = train(
        table.repartition(5, "v_mean").sortWithinPartitions("a_std"), SMALL_FOREST
    )
    assert tuples(retrained.add_score(table)) == tuples(forest[0].add_score(table))


def test_classifying_text_input_runs_in_single_stage(spark, forest, tmp_path):
    (tmp_path / "test.txt").write_text(record(1, steady_path(random.Random(9))))
    predictions = forest[0].classify(scan_unlabeled(spark, str(tmp_path)))
    assert "Exchange" not in get_physical_plan(
        predictions
    ) and "Python" not in get_physical_plan(predictions)
    assert predictions.first().predicted_label == 0


def test_out_of_fold_scores_have_no_label_leakage(table):
    flipped = table.withColumn("label", expr("if(fold = 2, 1 - label, label)"))
    scores = [
        validation.out_of_fold_scores(df, [SMALL_FOREST], [2]).select(
            "traj_id", "human_score"
        )
        for df in (table, flipped)
    ]
    assert scores[0].count() == table.where("fold = 2").count()
    assert_same_rows(*map(tuples, scores))


def test_roc_auc_counts_ties_as_half_and_requires_both_classes(table, forest):
    scored = (
        forest[0].add_score(table).withColumn("human_score", F.round("human_score", 1))
    )
    expected = roc_area(*zip(*tuples(scored.select("label", "human_score"))))
    assert validation.roc_auc(scored) == pytest.approx(expected)
    assert validation.roc_auc(scored.where("label = 0")) is None
