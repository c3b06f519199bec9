"""Tests for query edge cases, using small inputs with hand-computed expected results."""

import math
from datetime import timedelta
from itertools import count

import pytest

from cursorsift.operators.features import FEATURES_42, FEATURES_61
from cursorsift.plans.catalogue import all_queries
from tests.builders import write_tables
from tests.comparison import assert_same_rows, get_physical_plan, tuples
from tests.odd_rows import NOON

# Steps, in order: normal, zero duration, zero distance, negative duration, normal.
UNEVEN_PATH = [
    (0, 0, 0),
    (3, 4, 2),
    (None, 9, 9),
    (1, 4, 2),
    (1, 4, 6),
    None,
    (1, 2, 0),
    (5, 2, 4),
]

DETECTORS = [(1, "strict", 0.5), (2, "eager", 0.9), (3, "idle", 0.5)]


def at(**offset):
    return NOON + timedelta(**offset)


def make_attempt(traj_id, path, label=None, dataset="train", target=(0.0, 0.0)):
    return traj_id, dataset, path, *target, label


def path_with_duration(duration: int) -> list[tuple]:
    return [(0, 0, 0), (0, 0, duration)]


def make_log_row(traj_id, seq, x=0, t=0, device=1, received=NOON, moved=NOON):
    return traj_id, seq, device, x, 0, t, moved, received


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects the filtered rows."""
    input_dirs = (tmp_path / str(index) for index in count())

    def run_query(name: str, where: str = "true", **tables) -> list[tuple]:
        input_dir = write_tables(next(input_dirs), **tables)
        return tuples(all_queries()[name](spark, input_dir).where(where))

    return run_query


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "step_deltas",
            [
                (1, 3, 4, 2, 5.0, 1.0),
                (2, -2, 0, 0, 2.0, 2.0),
                (3, 0, 0, 4, 0.0, 4.0),
                (4, 0, -2, -6, 2.0, 3.0),
                (5, 4, 0, 4, 4.0, 2.0),
            ],
        ),
        ("step_velocity", [(1, 2.5, 1.5, 2.0), (3, 0.0, 0.0, 0.0), (5, 1.0, 1.0, 0.0)]),
        ("step_acceleration", [(3, -2.5 / 3, -0.5, -2 / 3)]),
        (
            "step_heading",
            [(1, math.atan(4 / 3)), (2, math.pi), (4, -math.pi / 2), (5, 0.0)],
        ),
    ],
)
def test_step_metrics(run, name, expected):
    attempts = [
        make_attempt(7, UNEVEN_PATH),
        make_attempt(8, [(1, 1, 1)]),
        make_attempt(9, None),
    ]
    assert_same_rows(run(name, attempts=attempts), [(7, *row) for row in expected])


def test_feature_vectors_for_single_point_path(run):
    [(_, label, vector_61, vector_42, _)] = run(
        "assemble_vector", attempts=[make_attempt(1, [(3, 4, 9)], 5)]
    )
    position_features = {
        f"x_{stat}": 3 for stat in ("first", "last", "min", "max", "mean")
    }
    position_features |= {
        f"y_{stat}": 4 for stat in ("first", "last", "min", "max", "mean")
    }
    target_features = {"end_dx_target": 3, "end_dist_target": 5, "min_abs_dx_target": 3}
    expected = {"n_points": 1, "y_distinct": 1, "t_first": 9, "past_target_ratio": 1}
    expected |= position_features | target_features
    assert label == 5 and vector_61 == [
        expected.get(name, 0) for name in sorted(FEATURES_61)
    ]
    assert vector_42 == [expected.get(name, 0) for name in sorted(FEATURES_42)]


def test_dataset_profile_and_point_density_grid(run):
    attempts = [
        make_attempt(1, UNEVEN_PATH, 1),
        make_attempt(2, [(49, 24, 0)], 1, target=(None, 1.0)),
        make_attempt(3, None, 2),
        make_attempt(4, [(-1, -1, 0), (50, 25, 1), (-50, -25, 2)], 0, "Train"),
    ]
    assert_same_rows(
        run("dataset_profile", attempts=attempts),
        [
            ("train", "human", 2, 7, 1, 6, 1, 1, 1, 1),
            ("train", "unlabelled", 1, 0, 0, 0, 1, 0, 0, 0),
            ("Train", "machine", 1, 3, 3, 3, 0, 0, 0, 0),
        ],
    )
    assert_same_rows(
        run("point_density_grid", attempts=attempts),
        [("human", 0, 0, 7, 2), ("machine", -1, -1, 2, 1), ("machine", 1, 1, 1, 1)],
    )


def test_speed_profile_weights_attempts_equally(run):
    attempts = [
        make_attempt(1, [(0, 0, 0), (1, 0, 1), (4, 0, 2), (4, 0, 100)], 1),
        make_attempt(2, [(0, 0, 0), (3, 0, 1), (3, 0, 100)], 1),
        make_attempt(3, [(0, 0, 0), (10, 0, 1), (10, 0, 100), (99, 0, 50)], 1),
    ]
    expected = [("human", 0, 3, 5.0, 3.0), ("human", 10, 3, 0.0, 0.0)]
    assert_same_rows(run("speed_profile_by_class", attempts=attempts), expected)


def test_landing_rank_is_relative_to_human_attempts_with_same_target(run):
    endpoints = [(2, 1), (2, 1), (5, 1), (9, 1), (1, 0), (5, None)]
    attempts = [
        make_attempt(i, [(x, 0, 0)], label) for i, (x, label) in enumerate(endpoints)
    ]
    attempts += [
        make_attempt(6, [(4, 0, 0)], 0, target=(0.5, 0.0)),
        make_attempt(7, [], 1),
    ]
    percentile_ranks = [0.5, 0.5, 0.75, 1.0, 0.0, 0.75]
    expected = [
        (i, float(x), 4, 3.5, percentile_ranks[i]) for i, (x, _) in enumerate(endpoints)
    ]
    expected.append((6, 3.5, 0, None, None))
    assert_same_rows(run("target_landing_rank", attempts=attempts), expected)


def test_plot_sample_breaks_hash_ties_by_id(run):
    colliding = [make_attempt(n * 2**31, [(1, 2, 3), None], 1) for n in range(-3, 27)]
    rows = run("plot_sample", attempts=[make_attempt(-(2**40), [], 1), *colliding])
    path = [{"x": 1, "y": 2, "t": 3}]
    assert_same_rows(
        rows, [("train", "human", n + 4, n * 2**31, path) for n in range(-3, 22)]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "class_feature_summary",
            [
                ("duration", 0, 2, 200.0, 300.0, -100.0, 500.0),
                ("duration", 1, 2, 700.0, 200.0, 500.0, 900.0),
            ],
        ),
        (
            "feature_histogram",
            [
                ("duration", "machine", -1, 1, 0.5),
                ("duration", "machine", 1, 1, 0.5),
                ("duration", "human", 1, 2, 1.0),
                ("duration", "unlabelled", 1, 1, 1.0),
            ],
        ),
        ("feature_separation", [("duration", 2, 2, 3.5 / 4, 1000 / 13)]),
        (
            "feature_drift",
            [("later", "duration", 4, 1, 0.75), ("void", "duration", 4, 0, None)],
        ),
    ],
)
def test_feature_statistics_with_ties_and_nulls(run, name, expected):
    cases = [(-100, 0), (500, 0), (500, 1), (900, 1)]
    attempts = [
        make_attempt(i, path_with_duration(duration), label)
        for i, (duration, label) in enumerate(cases)
    ]
    attempts += [
        make_attempt(4, [], 1),
        make_attempt(5, path_with_duration(900), None, "later"),
    ]
    attempts.append(make_attempt(6, None, None, "void"))
    assert_same_rows(run(name, "feature = 'duration'", attempts=attempts), expected)


def test_class_report_counts_distinct_ids_and_skips_null_features(run):
    lines = [
        (1, "1 0,0,0;9,9,9; 0,0 0"),
        (2, "01 4,0,0;1,4,5; 0,0 1\r"),
        (1, "2 7,7,7 2,0 1"),
        (1, "3 1,1,1 0,0 0"),
        (1, "4 made up and faulty"),
    ]
    assert_same_rows(
        run("explore_training_set", train_lines=lines),
        [
            (1, 2, 3, 1, 0.5, 1.0, 3.0, 2.5, 1.0, 0.0, None, None),
            (0, 1, 1, 0, 0.0, 0.0, 1.0, 0.0, None, None, None, None),
        ],
    )


# IDs 0 to 4 map to folds 0, 3, 1, 4 and 2. Attempt 5 has an invalid label, and 9 does not exist.
EVALUATION_TABLES = {
    "attempts": [
        make_attempt(0, [(2, 0, 0), (1, 0, 0)] * 15, 0),
        make_attempt(1, None, 0),
        make_attempt(2, [], 0),
        make_attempt(3, [(0, 0, 0)] * 29, 1),
        make_attempt(4, [(0, 0, 0)] * 150, 1),
        make_attempt(5, [], 2),
    ],
    "detectors": DETECTORS,
    "detector_scores": [
        (0, 1, 0.9, at(hours=-1)),
        (0, 1, 0.3, NOON),
        (0, 1, 0.8, NOON),
        (0, 1, math.nan, at(hours=1)),
        (1, 1, 0.5, NOON),
        (2, 1, 1.5, NOON),
        (3, 1, 0.3, NOON),
        (4, 1, 1.0, NOON),
        (5, 1, 0.0, NOON),
        (9, 1, 0.7, NOON),
        (5, 2, 0.8, NOON),
        (9, 2, 0.8, NOON),
        (4, 2, 0.9, NOON),
    ],
}


@pytest.mark.parametrize(
    ("name", "where", "expected"),
    [
        (
            "confusion_counts",
            "true",
            [(1, 1, 1, 2, 1, 1), (2, 0, 0, 3, 2, 4), (3, 0, 0, 3, 2, 5)],
        ),
        (
            "weighted_f_score",
            "detector_id = 1",
            [(1, -1, 0.5, 1 / 3, 500 / 12), (1, 0, 1.0, 1.0, 100.0)]
            + [(1, fold, 0.0, 0.0, 0.0) for fold in range(1, 5)],
        ),
        (
            "precision_recall_curve",
            "true",
            [
                (1, 1, 0.3, 1, 1, 2, 0.5, 1 / 3, 500 / 12, False),
                (1, 2, 0.5, 2, 1, 1, 2 / 3, 2 / 3, 1000 / 15, True),
                (1, 3, 1.0, 2, 2, 1, 0.5, 2 / 3, 1000 / 18, False),
                (2, 1, 0.9, 0, 1, 3, 0.0, 0.0, 0.0, True),
            ],
        ),
        (
            "score_calibration",
            "detector_id = 1",
            [
                (1, 3, 2, 0.3, 0.5, 0.29),
                (1, 5, 1, 0.5, 0.0, 0.25),
                (1, 9, 1, 1.0, 1.0, 0.0),
            ],
        ),
        (
            "error_slices",
            "detector_id = 1 AND 'all' IN (backtracks, length_band)",
            [
                (1, "all", "all", 4, 1, 1, 0.5),
                (1, "yes", "all", 1, 0, 0, 0.0),
                (1, "no", "all", 3, 1, 1, 2 / 3),
                (1, "all", "short", 2, 1, 1, 1.0),
                (1, "all", "medium", 1, 0, 0, 0.0),
                (1, "all", "long", 1, 0, 0, 0.0),
            ],
        ),
        ("detector_agreement", "true", [(1, 2, 1, 0, 1, 1, 0.4)]),
    ],
)
def test_detector_evaluation_metrics(run, name, where, expected):
    assert_same_rows(run(name, where, **EVALUATION_TABLES), expected)


@pytest.mark.usefixtures("many_partitions")
def test_threshold_lookup_uses_broadcast_join(spark, tmp_path):
    plan = get_physical_plan(
        all_queries()["detector_agreement"](
            spark, write_tables(tmp_path, **EVALUATION_TABLES)
        )
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_audit_compares_resent_points_to_first_occurrence_across_days(run):
    tomorrow = at(days=1)
    log = [
        make_log_row(1, 0, x=5),
        make_log_row(1, 0, x=5),
        make_log_row(1, 0, x=6),
        make_log_row(1, 0, x=None, received=at(hours=-1)),
        make_log_row(1, 1, received=at(minutes=10)),
        make_log_row(1, 0, x=5, received=tomorrow),
        make_log_row(1, 0, x=4, received=tomorrow, moved=None),
    ]
    expected = [(NOON.date(), 5, 1, 2, 1, 1, 0), (tomorrow.date(), 2, 0, 0, 1, 1, 1)]
    assert_same_rows(run("pointer_log_audit", pointer_log=log), expected)


def test_sampling_stats_exclude_intervals_across_sequence_gaps(run):
    samples = [
        (1, 0, 0),
        (1, 1, 10),
        (1, 1, 99),
        (1, 2, 20),
        (1, 4, 50),
        (2, 0, 7),
        (2, 1, 5),
    ]
    log = [
        make_log_row(traj_id, seq, None, t)
        for traj_id, seq, t in [*samples, (2, 2, 3), (3, 0, 0)]
    ]
    log += [make_log_row(1, 3, t=None), make_log_row(1, 3, t=30, device=None)]
    assert run("device_rhythm", pointer_log=log) == [(1, 2, 4, 4.0, -2, 0.5)]


def make_recording(step: int, shift: int = 0, points: int = 10) -> list[tuple]:
    return [(shift + step * n * n, shift, shift + 5 * n) for n in range(points)]


def test_replay_detection_matches_shifted_paths_but_not_short_or_slower_paths(run):
    slower = [(x, y, 2 * t) for x, y, t in make_recording(1)]
    paths = [
        make_recording(1),
        [None, *make_recording(1, 70)],
        slower,
        *[make_recording(2, points=9)] * 2,
    ]
    attempts = [make_attempt(5 + i, path, i % 2) for i, path in enumerate(paths)]
    assert_same_rows(
        run("replayed_paths", attempts=attempts), [(5, 5, 2, 1), (6, 5, 2, 1)]
    )


def test_rings_link_devices_transitively_by_shared_recordings(run):
    device_recordings = [
        (30, 1),
        (20, 1),
        (20, 2),
        (10, 2),
        (40, 3),
        (40, 3),
        (None, 3),
    ]
    challenges = [
        (i, device, NOON, 0.0, 0.0) for i, (device, _) in enumerate(device_recordings)
    ]
    log = [
        make_log_row(i, (i + 1) * seq, x, t, device=99)
        for i, (_, step) in enumerate(device_recordings)
        for seq, (x, _, t) in enumerate(make_recording(step, shift=i))
    ]
    rings = run("replay_device_rings", pointer_log=log, challenges=challenges)
    assert_same_rows(rings, [(10, 10, 3), (20, 10, 3), (30, 10, 3)])


def test_streaming_features_span_sequence_gaps_and_keep_first_duplicate(run):
    log = [
        make_log_row(1, 7, 4, 6),
        make_log_row(1, 0, 0, 0),
        make_log_row(1, 2, 6, 6),
        make_log_row(2, 0),
    ]
    log += [
        make_log_row(1, 2, -50, 1, received=at(seconds=1)),
        make_log_row(3, 0, x=None),
    ]
    expected = [(1, 3, 6, 8.0, 1, 1.0), (2, 1, 0, 0.0, 0, None)]
    assert_same_rows(run("stream_attempt_features", pointer_log=log), expected)


def test_two_minute_response_window_has_inclusive_bounds(run):
    challenges = [(traj_id, 1, NOON, None, None) for traj_id in (1, 1, 2)]
    log = [
        make_log_row(1, 0, None),
        make_log_row(1, 0),
        make_log_row(1, 1, received=at(minutes=2)),
        make_log_row(3, 0),
    ]
    log += [
        make_log_row(2, 0, received=at(microseconds=shift))
        for shift in (-1, 120_000_001)
    ]
    assert_same_rows(
        run("stream_challenge_outcomes", pointer_log=log, challenges=challenges),
        [(1, NOON, 2, NOON, "answered"), (2, NOON, 0, None, "expired")],
    )


def test_flag_rate_counts_each_distinct_score_in_four_sliding_windows(run):
    scores = [(1, 1, 0.0, NOON), (1, 1, -0.0, NOON), (1, 1, 0.5, at(seconds=-1))]
    scores += [(2, 1, None, NOON), (2, 8, 0.1, NOON)]
    expected = [(1, at(minutes=-60), 1, 0, 0.0), (1, NOON, 1, 1, 1.0)]
    expected += [(1, at(minutes=minutes), 2, 1, 0.5) for minutes in (-45, -30, -15)]
    assert_same_rows(
        run("stream_flag_rate", detector_scores=scores, detectors=DETECTORS), expected
    )


def test_latest_review_sets_or_retracts_ground_truth_label(run):
    reviews = [
        (1, 0, 1, NOON),
        (2, 0, 0, NOON),
        (3, 1, 0, NOON),
        (9, 1, 1, at(hours=-1)),
    ]
    reviews += [(4, 3, 1, NOON), (5, 3, None, at(hours=1)), (6, 9, 1, NOON)]
    assert_same_rows(
        run("stream_review_score", label_reviews=reviews, **EVALUATION_TABLES),
        [(1, 1, 0, 1, 1, 500 / 7), (2, 0, 1, 0, 0, 0.0), (3, 0, 0, 0, 0, 0.0)],
    )
