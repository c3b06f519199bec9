"""Performance regression tests for model training and inspection, using synthetic paths."""

from dataclasses import replace

import numpy as np
import pytest

from cursorsift.models import boosting, detector, explanation
from cursorsift.models.validation import holdout_split, roc_auc, build_training_table
from tests.builders import make_attempts, make_labeled_paths
from tests.small_models import SMALL_BOOSTED, SMALL_FOREST


@pytest.fixture(scope="module")
def table(spark):
    paths, labels = make_labeled_paths(seed=2, count=200)
    noisy_labels = [
        1 - label if i % 7 == 0 else label for i, label in enumerate(labels)
    ]
    return build_training_table(
        make_attempts(spark, paths, noisy_labels), SMALL_BOOSTED
    )


@pytest.fixture
def walked(monkeypatch):
    """Spy on `boosting._leaves` to record each tree converted to a per-row traversal expression."""
    recorded_trees = []
    original_leaves = boosting._leaves

    def leaves_spy(trees, values):
        recorded_trees.extend(trees)
        return original_leaves(trees, values)

    monkeypatch.setattr(boosting, "_leaves", leaves_spy)
    return recorded_trees


def test_boosting_traverses_each_tree_once(table, walked):
    detector.train(table, replace(SMALL_BOOSTED, max_depth=2))
    assert len(walked) == SMALL_BOOSTED.trees


@pytest.mark.parametrize("rows", [240_000, 400_000, 2_400_000, 10**9])
def test_large_fit_has_enough_rows_per_task_to_amortize_histograms(rows):
    assert (
        20_000
        <= rows / detector._num_training_tasks(rows)
        <= detector.MAX_ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "preset", [SMALL_BOOSTED, SMALL_FOREST], ids=lambda preset: preset.name
)
def test_partial_dependence_is_exact_without_rescoring_each_grid_point(
    table, preset, monkeypatch
):
    feature_names = ("dt_std", "a_max", "v_mean")
    model = detector.train(
        table, replace(preset, features=feature_names, features_per_split=2, trees=3)
    )
    with monkeypatch.context() as patch:
        patch.delattr(detector.Detector, "add_score")
        curves = explanation.partial_dependence(table, model, (25, 95)).collect()

    assert len(curves) == 6
    for point in curves:
        overridden = table.drop(point.feature).selectExpr(
            "*", f"{point.feature_value}D {point.feature}"
        )
        scores = np.array(
            [row.human_score for row in model.add_score(overridden).collect()]
        )
        assert point.mean_score == pytest.approx(scores.mean(), abs=1e-12)
        assert point.flag_share == (scores < preset.threshold).mean()


def test_loss_curve_matches_truncated_models_without_per_row_traversal(table, walked):
    model = detector.train(table, replace(SMALL_BOOSTED, trees=3, learning_rate=0.5))
    walked.clear()
    curve = model.loss_curve(table)

    assert len(curve) == 3 and not walked
    for n_trees, loss in enumerate(curve, 1):
        scored = model.first_trees(n_trees).add_score(table).toPandas()
        true_class_probs = np.where(
            scored.label == 1, scored.human_score, 1 - scored.human_score
        )
        assert loss == pytest.approx(-np.log(true_class_probs).mean(), abs=1e-12)
