"""Test threshold classification and evaluation metrics against hand-computed cases."""

import math

import pytest

from cursorsift.operators import evaluation
from cursorsift.sources.tables import read_table, small_table
from tests.builders import make_attempts, make_dataframe
from tests.comparison import get_physical_plan, tuples


def test_f_score_weights_precision_above_recall(spark):
    counts = [(6, 2, 4), (6, 4, 2), (10, 0, 0), (0, 0, 10), (0, 0, 0)]
    rows = tuples(
        evaluation.weighted_f_score(
            small_table(spark, counts, "tp int, fp int, fn int")
        )
    )
    assert [row[3:] for row in rows] == [
        (0.75, 0.6, pytest.approx(68.181818)),
        (0.6, 0.75, pytest.approx(65.217391)),
        (1, 1, 100),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_score_at_threshold_is_human_and_invalid_score_yields_null(spark):
    scores = [(score,) for score in (0.0, 0.86, 0.87, 1.0, 1.01, -0.01, math.nan, None)]
    predictions = evaluation.threshold_classify(
        small_table(spark, scores, "human_score double")
    )
    assert tuples(predictions) == [
        (0.0, 0),
        (0.86, 0),
        (0.87, 1),
        (1.0, 1),
        *[(None, None)] * 4,
    ]


def test_fold_assignment_depends_only_on_traj_id(spark):
    ids = small_table(
        spark, [(1,), (2,), (3,), (2**31 + 1,), (1 - 2**31,)], "traj_id bigint"
    )
    assert [fold for _, fold in tuples(evaluation.assign_folds(ids))] == [3, 1, 4, 3, 3]


def test_threshold_sweep_is_exact_at_float_boundaries(spark):
    values = [
        score
        for pct in range(101)
        for score in (
            math.nextafter(pct / 100, 0),
            pct / 100,
            math.nextafter(pct / 100, 1),
        )
    ]
    scores = small_table(
        spark,
        [(1, i, score) for i, score in enumerate(values)],
        "detector_id bigint, traj_id bigint, human_score double",
    )
    machines = make_attempts(spark, [[]] * len(values), [0] * len(values))
    sweep = evaluation.threshold_sweep(
        scores, machines, make_dataframe(spark, "detectors", [(1, "a", 0.5)])
    )
    expected = {
        pct: sum(score < pct / 100 for score in values) for pct in range(1, 101)
    }
    assert dict(tuples(sweep.select("threshold_pct", "tp"))) == expected


def test_confusion_counts_prunes_points_column(spark, odd_tables):
    score_log, attempts, detectors = (
        read_table(spark, odd_tables, name)
        for name in ("detector_scores", "attempts", "detectors")
    )
    counts = evaluation.confusion_counts(
        evaluation.latest_scores(score_log), attempts, detectors
    )
    assert "points" not in get_physical_plan(counts)
