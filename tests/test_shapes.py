"""Tests for path resampling and simplification."""

import random
from fractions import Fraction

from cursorsift.operators.shapes import resample_paths, simplify_paths
from cursorsift.plans import paths as queries
from tests.builders import MAX_COORDINATE, make_attempts, read_paths
from tests.comparison import tuples


def squared_distance(point, start, end) -> Fraction:
    segment = (end[0] - start[0], end[1] - start[1])
    offset = (point[0] - start[0], point[1] - start[1])
    dot_product = offset[0] * segment[0] + offset[1] * segment[1]
    projection = min(
        max(Fraction(dot_product, segment[0] ** 2 + segment[1] ** 2 or 1), 0), 1
    )
    return (offset[0] - projection * segment[0]) ** 2 + (
        offset[1] - projection * segment[1]
    ) ** 2


def reference_corners(path, start, end) -> set[int]:
    interior_indices = range(start + 1, end)
    distances = {
        i: squared_distance(path[i], path[start], path[end]) for i in interior_indices
    }
    farthest = max(distances, key=distances.get, default=None)
    if farthest is None or distances[farthest] <= 15**2:
        return {start, end}
    return reference_corners(path, start, farthest) | reference_corners(
        path, farthest, end
    )


def reference_simplify_paths(paths: dict) -> list[tuple]:
    return sorted(
        (traj_id, seq, *path[seq])
        for traj_id, path in paths.items()
        if path
        for seq in reference_corners(path, 0, len(path) - 1)
    )


def test_simplify_paths_matches_recursive_reference(spark, odd_tables):
    actual = tuples(queries.simplify_paths(spark, odd_tables))
    assert sorted(actual) == reference_simplify_paths(read_paths(odd_tables))


def test_simplify_paths_is_exact_for_ties_loops_and_large_coordinates(spark):
    rng = random.Random(1)
    paths = [
        [(0, 0, 0), (50, 15, 1), (100, 0, 2)],
        [(0, 0, 0), (9, 12, 1), (0, 0, 2)],
        [(0, 0, 0), (116, 0, 1), (100, 0, 2)],
        [(-MAX_COORDINATE, 0, 0), (0, 15, 1), (1, 16, 2), (MAX_COORDINATE, 1, 3)],
        *(
            [
                (scale * rng.randint(-3, 3), scale * rng.randint(-3, 3), t)
                for t in range(25)
            ]
            for scale in (5, 15, 5461, 5462, MAX_COORDINATE // 3)
            for _ in range(20)
        ),
    ]
    actual = tuples(simplify_paths(make_attempts(spark, paths)))
    assert sorted(actual) == reference_simplify_paths(dict(enumerate(paths)))


def test_resampled_points_are_evenly_spaced_by_arc_length(spark):
    corner = [(10, 0, 0), (10, 0, 5), (16, 0, 3), (16, 0, 9), (16, -2, 9)]
    samples = tuples(
        resample_paths(make_attempts(spark, [corner, [(4, 5, 6)] * 2, []]), samples=5)
    )
    coordinates = [row[2:] for row in samples]
    assert coordinates == [(10, 0), (12, 0), (14, 0), (16, 0), (16, -2), *[(4, 5)] * 5]
