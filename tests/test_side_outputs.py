"""Tests that each job's result can be reproduced from its side outputs."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cursorsift.jobs import profiling, reports
from cursorsift.models import blend
from cursorsift.models.detector import Detector
from cursorsift.plans.features_sql import FEATURE_SET_61
from tests.builders import make_attempts, make_dataframe, write_tables
from tests.comparison import run_sql
from tests.odd_rows import NOON
from tests.small_models import SMALL_BOOSTED, SMALL_FOREST

TINY_PRESETS = {
    "BOOSTED": replace(SMALL_BOOSTED, trees=2, max_depth=2),
    "FOREST": replace(SMALL_FOREST, max_depth=2),
}


@pytest.fixture(scope="module")
def features(sample_tables) -> pd.DataFrame:
    return (
        run_sql(sample_tables, FEATURE_SET_61)
        .to_pandas()
        .set_index("traj_id")
        .fillna(0)
    )


def standardized(features: pd.DataFrame, scaling: pd.DataFrame) -> np.ndarray:
    names, means, stddevs = (scaling.iloc[:, column].to_numpy() for column in range(3))
    return (features[names].to_numpy(float) - means) / stddevs


def test_pca_loadings_reproduce_projection(spark, sample_tables, features, tmp_path):
    actual = profiling.project_features(spark, sample_tables, str(tmp_path)).toPandas()
    loadings = pd.read_parquet(tmp_path / "loadings")
    expected = (
        standardized(features.loc[actual.traj_id], loadings) @ loadings[["pc1", "pc2"]]
    )
    np.testing.assert_allclose(actual[["pc1", "pc2"]], expected, atol=1e-8)


def test_human_profile_reproduces_novelty_scores(
    spark, sample_tables, features, tmp_path
):
    scored = profiling.score_novelty(spark, sample_tables, str(tmp_path)).toPandas()
    profile = pd.read_parquet(tmp_path / "human_profile")
    z = standardized(features.loc[scored.traj_id], profile)
    inverse = np.linalg.inv(
        np.stack(profile.correlations) + 0.01 * np.eye(len(profile))
    )
    np.testing.assert_allclose(
        scored.novelty, np.sqrt((z @ inverse * z).sum(axis=1)), rtol=1e-8
    )


def test_style_summaries_match_cluster_assignments(
    spark, sample_tables, features, tmp_path
):
    assignments = profiling.cluster_styles(
        spark, sample_tables, str(tmp_path)
    ).toPandas()
    styles = pd.read_parquet(tmp_path / "styles").sort_values("cluster_id")
    by_cluster = assignments.join(features, "traj_id").groupby("cluster_id")
    assert list(styles.attempts) == list(by_cluster.size())
    np.testing.assert_allclose(styles.straightness, by_cluster.straightness.mean())


def test_blend_weights_reproduce_all_attempt_scores(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        attempts=[
            (i, "train", [], 0.0, 0.0, label) for i, label in enumerate([0, 1, 1, None])
        ],
        detector_scores=[(0, 1, 0.25, NOON), (1, 1, 1.0, NOON), (3, 1, 0.0, NOON)],
        detectors=[(1, "only", 0.5)],
    )
    coefficients = reports.blend_scores(spark, input_dir, str(tmp_path)).first()
    scores = pd.read_parquet(tmp_path / "scores").sort_values("traj_id").human_score
    log_odds = coefficients.intercept + coefficients.weight * np.array(
        [-0.25, 0.5, 0, -0.5]
    )
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-log_odds)))


def test_blend_supports_many_detectors(spark):
    detectors = make_dataframe(
        spark, "detectors", [(n, str(n), 0.5) for n in range(1200)]
    )
    scores = make_dataframe(
        spark, "detector_scores", [(0, 1199, 0.0, NOON), (1, 1199, 1.0, NOON)]
    )
    weights, _ = blend.fit_score_blend(
        scores, make_attempts(spark, [[], []], [0, 1]), detectors
    )
    assert [row.detector_id for row in weights.where("weight != 0").collect()] == [1199]
