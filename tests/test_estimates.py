"""Check approximate and numerically fitted results against exact NumPy or SQL references."""

import math

import numpy as np
import pytest

from cursorsift.models import blend, profiles, styles
from cursorsift.operators import evaluation as measures
from cursorsift.operators.features import FEATURES_42, extract_features
from cursorsift.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    features_sql,
    traffic,
)
from cursorsift.plans.shared_sql import (
    CURRENT_SCORES,
    LABEL_CLASS,
    POINTS,
    STEPS,
    build_query,
)
from cursorsift.sources.tables import read_table
from tests.builders import make_attempts, make_dataframe, make_labeled_paths
from tests.comparison import f_score, run_sql, tuples
from tests.odd_rows import GOLDEN_PATH, NOON


@pytest.fixture(scope="module")
def features(sample_tables):
    table = (
        run_sql(sample_tables, features_sql.FEATURE_SET_61)
        .to_pandas()
        .set_index("traj_id")
    )
    return table.fillna({"label": -1}).fillna(0).sort_index()


def to_pandas_by_id(df):
    return df.toPandas().set_index("traj_id").sort_index()


def standardized(values, reference):
    return ((values - reference.mean()) / reference.std(ddof=0)).to_numpy()


def test_approx_speed_quantiles_are_within_rank_error_bound(spark, odd_tables):
    select = f"""SELECT dataset, {LABEL_CLASS}, list(v ORDER BY v)
                 FROM velocities JOIN attempts USING (traj_id) GROUP BY ALL"""
    exact = {
        row[:2]: row[2]
        for row in tuples(run_sql(odd_tables, build_query(POINTS, STEPS, select)))
    }
    rows = tuples(exploration.approx_speed_quantiles(spark, odd_tables))

    assert len(set(row[:3] for row in rows)) == len(rows) == 7 * len(exact)
    for dataset, label_class, pct, steps, speed in rows:
        speeds = exact[dataset, label_class]
        min_rank = max(math.floor(steps * (pct / 100 - 0.001) - 1), 1)
        max_rank = min(math.ceil(steps * (pct / 100 + 0.001) + 1), steps)
        assert (
            steps == len(speeds)
            and speeds[min_rank - 1] <= speed <= speeds[max_rank - 1]
        )


def test_approx_cell_reach_is_close_to_exact_counts(spark, odd_tables):
    sql = """SELECT coalesce(day::VARCHAR, 'all'), gx, gy, count(*), count(DISTINCT traj_id),
                    count(DISTINCT device_id)
             FROM (SELECT *, received_at::DATE AS day, floor(x / 200)::BIGINT AS gx,
                          floor(y / 100)::BIGINT AS gy FROM pointer_log)
             WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY gx, gy, ROLLUP (day)"""
    estimates = sorted(tuples(traffic.approx_cell_reach(spark, odd_tables)))
    for estimate, exact in zip(
        estimates, sorted(tuples(run_sql(odd_tables, sql))), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.05)


def test_feature_projection_matches_svd(spark, sample_tables, features):
    values = features[list(FEATURES_42)]
    z = standardized(values, values)
    components = np.linalg.svd(z, full_matrices=False).Vh[:2]
    signs = [np.sign(max(component, key=abs)) for component in components]
    actual = to_pandas_by_id(exploration.feature_projection(spark, sample_tables))
    np.testing.assert_allclose(
        actual[["pc1", "pc2"]], z @ components.T * signs, atol=1e-8
    )


def test_novelty_matches_mahalanobis_distance_from_human_class(
    spark, sample_tables, features
):
    values = features[list(FEATURES_42)]
    humans = values[features.label == 1]
    z = standardized(values, humans)
    inverse_corr = np.linalg.inv(humans.corr() + 0.01 * np.eye(42))
    actual = to_pandas_by_id(exploration.novelty_scores(spark, sample_tables))
    np.testing.assert_allclose(
        actual.novelty, np.sqrt((z @ inverse_corr * z).sum(axis=1)), rtol=1e-8
    )


def test_novelty_ignores_features_with_zero_variance_in_human_class(spark):
    paths = [[(0, 0, 0), (1, 0, 10)], [(0, 0, 0), (3, 0, 10)], [(0, 0, 0), (6, 0, 999)]]
    features_df = extract_features(
        make_attempts(spark, paths, [1, 1, 0]), ["path_len", "duration"]
    )
    novelty = to_pandas_by_id(profiles.novelty_scores(features_df)[0]).novelty
    np.testing.assert_allclose(novelty, np.array([1, 1, 4]) / math.sqrt(1.01))


@pytest.mark.parametrize("labels", [[], [0], [1, 0, 0]])
def test_profiles_and_styles_handle_zero_variance_input(spark, labels):
    attempts = make_attempts(spark, [GOLDEN_PATH] * len(labels), labels)
    features_df = extract_features(attempts, ["v_mean", "duration"])
    assignments, _ = styles.cluster_machine_styles(attempts)
    projection, _ = profiles.feature_projection(features_df)

    assert tuples(profiles.feature_correlation(features_df)) == [
        ("duration", "v_mean", None)
    ]
    assert [row[2:] for row in tuples(projection)] == [(0, 0)] * len(labels)
    assert [row[2] for row in tuples(profiles.novelty_scores(features_df)[0])] == [
        None
    ] * len(labels)
    assert [row[1:] for row in tuples(assignments)] == [(0, 0)] * labels.count(0)


def test_machine_style_clusters_are_k_means_fixed_point(spark, sample_tables, features):
    machines = features[features.label == 0]
    values = machines[
        ["back_ratio", "still_ratio", "straightness", "horizontal_ratio"]
    ].join(np.log1p(machines[["n_points", "dt_std", "v_std", "y_std"]]))
    z = standardized(values, values)
    actual = to_pandas_by_id(exploration.cluster_machine_styles(spark, sample_tables))
    cluster_ids = actual.cluster_id.to_numpy()
    centroids = np.array(
        [z[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = np.linalg.norm(z[:, None] - centroids, axis=2)

    assert list(actual.index) == list(machines.index)
    np.testing.assert_allclose(
        actual.distance, distances[np.arange(len(z)), cluster_ids], atol=1e-9
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert (actual.distance**2).mean() <= 4


def test_clustering_separates_two_distinct_styles(spark):
    assignments, clusters = styles.cluster_machine_styles(
        make_attempts(spark, *make_labeled_paths(1, 80)), 2
    )
    assert (
        len(
            {
                (traj_id % 4, cluster_id)
                for traj_id, cluster_id, _ in tuples(assignments)
            }
        )
        == 2
    )
    assert tuples(clusters.select("attempts")) == [(20,), (20,)]


def test_blend_weights_match_newtons_method(spark, odd_tables):
    scores = run_sql(odd_tables, build_query(CURRENT_SCORES, "FROM scores")).to_pandas()
    ground_truth = run_sql(
        odd_tables, "SELECT traj_id, label FROM attempts WHERE label IN (0, 1)"
    )
    actual = evaluation.fit_score_blend(spark, odd_tables).toPandas()
    score_matrix = scores.pivot(
        index="traj_id", columns="detector_id", values="human_score"
    ).reindex(index=ground_truth["traj_id"].to_numpy(), columns=actual.detector_id)
    inputs = np.column_stack(
        [np.ones(len(score_matrix)), (score_matrix - 0.5).fillna(0)]
    )

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (p - ground_truth["label"].to_numpy()) / len(p) + 0.001 * weights
        )
        hessian = inputs.T * (p * (1 - p)) @ inputs / len(p) + 0.001 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)

    assert len(actual) == 8 and list(actual.n_scored) == list(score_matrix.count())
    assert (actual.weight[actual.n_scored == 0] == 0).all()
    np.testing.assert_allclose(actual.weight, weights[1:], rtol=0, atol=1e-11)
    np.testing.assert_allclose(actual.intercept, weights[0], rtol=0, atol=1e-11)


def test_blend_without_labels_returns_neutral_scores(spark, odd_tables):
    scores = measures.latest_scores(read_table(spark, odd_tables, "detector_scores"))
    detectors = read_table(spark, odd_tables, "detectors")
    weights, blended = blend.fit_score_blend(
        scores, make_attempts(spark, [[], []]), detectors
    )
    assert {row[1:] for row in tuples(weights)} == {(0, 0, 0)}
    assert sorted(tuples(blended)) == [(0, 0.5), (1, 0.5)]


@pytest.mark.parametrize("labels", [[1, 1], [0, 1]])
def test_regularization_keeps_blend_finite_on_separable_labels(spark, labels):
    scores = make_dataframe(
        spark, "detector_scores", [(0, 1, 0.0, NOON), (1, 1, 1.0, NOON)]
    )
    detectors = make_dataframe(spark, "detectors", [(1, "perfect", 0.5)])
    _, blended = blend.fit_score_blend(
        scores, make_attempts(spark, [[], []], labels), detectors
    )
    assert (
        (abs(to_pandas_by_id(blended).human_score - labels)).between(0.001, 0.05).all()
    )


def test_confidence_intervals_match_bootstrap_over_attempts(spark, odd_tables):
    confusion = tuples(run_sql(odd_tables, evaluation_sql.CONFUSION_COUNTS))
    counts = {row[0]: row[1:5] for row in confusion}
    intervals = tuples(evaluation.score_confidence_interval(spark, odd_tables))
    rng = np.random.default_rng(0)

    assert sorted(row[0] for row in intervals) == sorted(counts)
    for detector_id, score, low, high in intervals:
        outcomes = np.repeat(
            [(0, 0), (1, 0), (0, 1), (1, 1)], counts[detector_id], axis=0
        )
        bootstrap_scores = [
            f_score(*rng.choice(outcomes, len(outcomes)).T) for _ in range(3000)
        ]
        bounds = np.percentile(bootstrap_scores, [1, 5, 95, 99])
        assert score == pytest.approx(f_score(*outcomes.T))
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
