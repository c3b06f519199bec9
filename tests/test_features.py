"""Test feature extraction: golden values, degenerate paths, invariances and the physical plan."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cursorsift.operators import motion, segments, shapes
from cursorsift.operators.columns import derive
from cursorsift.operators.features import (
    FAMILIES,
    FEATURES_42,
    FEATURES_61,
    extract_features,
)
from cursorsift.operators.pointer_log import assemble_trajectories
from cursorsift.sources.tables import read_table
from tests.builders import MAX_COORDINATE, make_attempts
from tests.comparison import assert_same_rows, get_physical_plan, tuples
from tests.odd_rows import GOLDEN_PATH

# Hand-computed values for GOLDEN_PATH, in each family's feature order.
GOLDEN_FEATURES = {
    "backtrack": (1, 1, 0.166667, 6, 1, 1, 0, 6),
    "position": (
        *(7, 0, 6, 0, 12, 6.428571, 3.736199),
        *(0, 12, 0, 12, 4.571429, 3.331973, 3, 28, 13.416408, 0.479157),
    ),
    "target": (-3, 5, 0, 0.142857),
    "timing": (0, 60, 10, 5.773503, 20, 0.166667),
    "speed": (0.44, 0.272764, 0.8, 0.5, 0.5, 0.8, 0.12, 0.305941, 0.24, 0.32, 0.166667),
    "acceleration": (
        0.000833,
        0.036084,
        -0.06,
        0.033333,
        0.030833,
        0.75,
        0.03562,
        0.033166,
    ),
    "angle": (1.127937, 0.481664, 0.6, 1.409921, 3.141593, 1.809237, 1),
}

DEGENERATE_CASES = [
    (
        [],
        {"n_points": 0, "path_len": 0, "back_runs": 0, "duration": None, "x_std": None},
    ),
    (
        [(0, 0, 0)],
        {"path_len": 0, "duration": 0, "x_std": 0, "back_ratio": None, "dt_mean": None},
    ),
    (
        [(0, 0, 0), (3, 4, 10)],
        {"v_std": 0, "a_mean": None, "sharp_turns": 0, "turn_std": None},
    ),
    (
        [(1, 1, 0), (1, 1, 10)],
        {"still_ratio": 1, "straightness": None, "heading_resultant": None},
    ),
    (
        [(0, 0, 5), (3, 4, 5), (6, 8, 5)],
        {"zero_dt_ratio": 1, "path_len": 10, "v_median": None},
    ),
    ([(0, 0, 10), (3, 4, 0), (6, 8, 10)], {"v_mean": 0.5, "dt_mean": 0, "duration": 0}),
    ([(9, 0, 0), (6, 0, 1), (6, 0, 2), (3, 0, 3)], {"back_runs": 1, "x_reversals": 0}),
    (
        [(1001 * i, 0, 10 * i) for i in range(3000)],
        {"v_std": 0, "a_pos_ratio": 0, "a_std": 0},
    ),
]

small_ints = st.integers(-20, 20)
paths = st.lists(
    st.lists(st.tuples(small_ints, small_ints, small_ints), max_size=12),
    min_size=10,
    max_size=20,
)


def compute_features(spark, input_paths, feature_names=FEATURES_61) -> list[dict]:
    return (
        extract_features(make_attempts(spark, input_paths), feature_names, keep=[])
        .toArrow()
        .to_pylist()
    )


def test_feature_sets_have_expected_sizes():
    assert (len(set(FEATURES_61)), len(set(FEATURES_42))) == (61, 42)


def test_golden_path(spark):
    (actual,) = compute_features(spark, [GOLDEN_PATH])
    for family, values in GOLDEN_FEATURES.items():
        expected = dict(zip(FAMILIES[family], values, strict=True))
        assert {name: actual[name] for name in expected} == pytest.approx(
            expected, abs=1e-6
        )


def test_degenerate_paths(spark):
    rows = compute_features(spark, [path for path, _ in DEGENERATE_CASES])
    for (_, expected), actual in zip(DEGENERATE_CASES, rows, strict=True):
        assert {name: actual[name] for name in expected} == expected
        assert all(value is None or math.isfinite(value) for value in actual.values())


@given(paths)
def test_features_are_translation_invariant_and_rates_scale_with_time(spark, originals):
    shifted = [[(x + 5000, y - 70, t + 900) for x, y, t in path] for path in originals]
    slowed = [[(x, y, 2 * t) for x, y, t in path] for path in originals]
    rows = compute_features(spark, originals + shifted + slowed, FEATURES_42)
    count = len(originals)

    for original_row, shifted_row, slowed_row in zip(
        rows[:count], rows[count:], rows[2 * count :]
    ):
        assert shifted_row == pytest.approx(original_row, abs=1e-9)
        for name, factor in {
            "v_mean": 2,
            "v_median": 2,
            "a_abs_mean": 4,
            "turn_std": 1,
        }.items():
            assert original_row[name] == (
                slowed_row[name] and pytest.approx(factor * slowed_row[name])
            )


@given(paths)
def test_explode_assemble_round_trip(spark, input_paths):
    attempts = make_attempts(spark, input_paths)
    pointer_log = derive(
        motion.explode_points(attempts), received_at="TIMESTAMP_NTZ'2024-05-06'"
    )
    assembled = assemble_trajectories(
        pointer_log.union(pointer_log).repartition(3, "t"), attempts
    )
    expected = attempts.where("size(points) > 0").selectExpr(
        "traj_id", "points", "0L", "target_x"
    )
    assert_same_rows(tuples(assembled.drop("target_y")), tuples(expected))


def test_turn_angle_sign_is_preserved_at_extreme_coordinates(spark):
    outbound = [
        (-MAX_COORDINATE, -MAX_COORDINATE, 0),
        (MAX_COORDINATE, MAX_COORDINATE - 1, 1),
    ]
    endpoints = [
        (-MAX_COORDINATE, -MAX_COORDINATE, 2),
        (-MAX_COORDINATE + 1, -MAX_COORDINATE + 1, 2),
        (-MAX_COORDINATE + 1, -MAX_COORDINATE, 2),
    ]
    turns = tuples(
        motion.step_turn(
            make_attempts(spark, [[*outbound, endpoint] for endpoint in endpoints])
        )
    )
    assert turns[0][2] == math.pi
    assert [math.copysign(1, turn) for *_, turn in turns[1:]] == [1, -1]


def test_rejects_unknown_features(spark):
    with pytest.raises(ValueError, match="jerk"):
        extract_features(make_attempts(spark, []), ["v_mean", "jerk"])


def test_extraction_is_single_stage_with_predicate_pushdown_and_column_pruning(
    spark, odd_tables
):
    features = extract_features(
        read_table(spark, odd_tables, "attempts"), FAMILIES["speed"]
    )
    plan = get_physical_plan(features.where("label = 1"))
    assert "Exchange" not in plan and "Python" not in plan
    assert "EqualTo(label,1)" in plan
    assert "target_x" not in plan and "ATAN2" not in plan


def test_filtering_on_feature_does_not_duplicate_expressions(spark, odd_tables):
    features = extract_features(read_table(spark, odd_tables, "attempts"))
    lambda_count = get_physical_plan(features).count("lambdafunction")
    assert (
        get_physical_plan(features.where("a_std > 1")).count("lambdafunction")
        == lambda_count
    )


def test_long_path_is_processed_without_truncation(spark):
    n_points = 200_000
    zigzag = "struct(i % 2 * 10 AS x, 0 AS y, bigint(i + i div 4 * 100) AS t)"
    attempts = spark.range(n_points, n_points + 1).selectExpr(
        "id AS traj_id",
        f"transform(sequence(0, int(id) - 1), i -> {zigzag}) AS points",
        "id / 4e4 AS target_x",
        "0D AS target_y",
    )
    feature_names = ["x_std", "ax_std", "v_median", "back_runs", "past_target_ratio"]
    x_std, _, v_median, back_runs, past_target = extract_features(
        attempts, feature_names, []
    ).first()

    assert (x_std, v_median, back_runs, past_target) == (5, 10, n_points // 2 - 1, 0.5)
    assert (
        segments.backtrack_runs(attempts).selectExpr("sum(steps)").first()[0]
        == back_runs
    )
    assert (
        segments.stroke_segments(attempts).where("path_len = 30").count()
        == n_points // 4
    )
    assert len(shapes.resample_paths(attempts).collect()) == 32
