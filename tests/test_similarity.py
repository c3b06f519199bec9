"""Tests for near-duplicate detection and nearest-neighbor search against brute-force results."""

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cursorsift.operators.near_copies import find_near_replays
from cursorsift.operators.neighbors import (
    PivotSearch,
    _find_k_nearest,
    nearest_labeled_paths,
)
from cursorsift.operators.tiles import search_tiles
from cursorsift.plans import similarity
from tests.builders import (
    MAX_COORDINATE,
    make_attempts,
    human_path,
    read_paths,
    read_rows,
)
from tests.comparison import tuples


def outline(path) -> np.ndarray:
    points = np.array(path, dtype=np.int64)[:, :2]
    return points - points[0]


def assert_finds_all_near_duplicates(actual: list[tuple], paths: dict) -> None:
    outlines = {
        traj_id: outline(path) for traj_id, path in paths.items() if len(path) >= 10
    }
    expected_pairs = {
        (a, b, distance)
        for a, left in outlines.items()
        for b, right in outlines.items()
        if a != b
        and len(left) == len(right)
        and (distance := np.abs(left - right).max()) <= 12
    }
    assert expected_pairs and set(actual) <= expected_pairs
    assert sorted(row[0] for row in actual) == sorted(
        {row[0] for row in expected_pairs}
    )


def test_near_replays_match_brute_force_on_sample_data(spark, sample_tables):
    actual = tuples(similarity.near_replays(spark, sample_tables))
    assert_finds_all_near_duplicates(actual, read_paths(sample_tables))


@pytest.mark.parametrize("bucket_size", [1, 1000])
def test_near_replays_at_tolerance_and_across_cell_boundaries(spark, bucket_size):
    rng = random.Random(5)
    paths = [[], [(0, 0, 0)] * 9, [(0, 0, 0)] * 9]
    paths += [
        [(sign * MAX_COORDINATE, 0, 0), *[(-sign * MAX_COORDINATE, 0, 0)] * 9]
        for sign in (1, -1)
    ]
    for offset in (12, 13) * 20:
        original = human_path(rng)
        jittered = [
            (x + rng.choice([-offset, offset]), y - offset, 3 * t)
            for x, y, t in original[1:]
        ]
        paths += [original, [original[0], *jittered]]
    actual = tuples(
        find_near_replays(make_attempts(spark, paths), bucket_size=bucket_size)
    )
    assert_finds_all_near_duplicates(actual, dict(enumerate(paths)))


@pytest.mark.parametrize("in_parts", [False, True])
def test_near_replays_in_skewed_bucket_with_identical_landmarks(
    spark, in_parts, request
):
    """The paths differ only at positions 1 and 2, which are not landmarks."""
    if in_parts:
        request.getfixturevalue("many_partitions")
    rng = random.Random(6)
    line = [(10 * i, 0, i) for i in range(65)]
    paths = [
        [line[0], (10, rng.randint(0, 300), 1), (20, rng.randint(0, 300), 2), *line[3:]]
        for _ in range(260)
    ]
    actual = tuples(find_near_replays(make_attempts(spark, paths + paths[:5])))
    assert_finds_all_near_duplicates(actual, dict(enumerate(paths + paths[:5])))


def shape(path) -> np.ndarray:
    points = outline(path).astype(float)
    arc_lengths = np.append(0, np.cumsum(np.hypot(*np.diff(points, axis=0).T)))
    sample_positions = np.linspace(0, arc_lengths[-1], 32)
    return np.concatenate(
        [np.interp(sample_positions, arc_lengths, axis) for axis in points.T]
    )


def neighbor_recall(actual: list[tuple], paths: dict, labels: dict) -> float:
    shapes = {traj_id: shape(path) for traj_id, path in paths.items() if path}
    labeled_shapes = np.array([shapes[i] for i in shapes if labels[i] in (0, 1)])
    k = min(5, len(labeled_shapes))
    neighbors_by_query = defaultdict(list)
    for traj_id, *neighbor in sorted(actual):
        neighbors_by_query[traj_id].append(neighbor)
    assert set(neighbors_by_query) == {i for i in shapes if labels[i] not in (0, 1)}

    hits = 0
    for traj_id, neighbors in neighbors_by_query.items():
        ranks, ids, neighbor_labels, distances = map(list, zip(*neighbors))
        assert ranks == list(range(1, k + 1)) and len(set(ids)) == k
        assert neighbor_labels == [labels[i] for i in ids] and distances == sorted(
            distances
        )
        expected_distances = [np.linalg.norm(shapes[i] - shapes[traj_id]) for i in ids]
        assert distances == pytest.approx(expected_distances, rel=1e-12, abs=1e-6)
        kth_distance = np.sort(
            np.linalg.norm(labeled_shapes - shapes[traj_id], axis=1)
        )[k - 1]
        hits += sum(distance <= kth_distance + 1e-6 for distance in distances)
    return hits / len(actual)


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_nearest_labeled_paths(spark, tables, request):
    input_dir = request.getfixturevalue(tables)
    labels = {row[0]: row[-1] for row in read_rows(input_dir, "attempts")}
    actual = tuples(similarity.nearest_labeled_paths(spark, input_dir))
    assert neighbor_recall(actual, read_paths(input_dir), labels) >= 0.97


@pytest.mark.usefixtures("many_partitions")
def test_nearest_paths_with_skewed_data_and_pivots_above_broadcast_limit(spark):
    rng = random.Random(7)
    paths = [human_path(rng) for _ in range(1000)] + [human_path(rng)] * 500
    labels = [rng.choice([0, 1, None]) for _ in paths]
    actual, broadcast_result = (
        sorted(
            tuples(
                nearest_labeled_paths(
                    make_attempts(spark, paths, labels), search=search
                )
            )
        )
        for search in (
            PivotSearch(pivot_factor=5, max_broadcast_pivots=n) for n in (64, 4096)
        )
    )
    assert actual == broadcast_result
    assert (
        neighbor_recall(actual, dict(enumerate(paths)), dict(enumerate(labels))) >= 0.9
    )


def test_nearest_paths_recall_on_noisy_data_requiring_many_probes(spark):
    rng = random.Random(8)
    paths = [
        [(100 * i, i and rng.randint(-6, 6), i) for i in range(32)] for _ in range(3000)
    ]
    labels = [None if i % 10 == 0 else i % 2 for i in range(len(paths))]
    search = PivotSearch(pivot_factor=13)
    actual = tuples(
        nearest_labeled_paths(make_attempts(spark, paths, labels), search=search)
    )
    assert (
        neighbor_recall(actual, dict(enumerate(paths)), dict(enumerate(labels))) >= 0.95
    )


@pytest.mark.parametrize("labels", [[None, 0, 1], [None, None, None]])
def test_nearest_paths_with_few_labeled_attempts(spark, labels):
    paths = [[(0, 0, 0)], [(0, 0, 0), (3, 4, 5)], [(7, 7, 7)]]
    actual = tuples(nearest_labeled_paths(make_attempts(spark, paths, labels)))
    assert sorted(row[:3] for row in actual) == (
        [(0, 1, 2), (0, 2, 1)] if 1 in labels else []
    )


def test_knn_memory_is_bounded_when_distances_tie():
    queries = pa.table({"id": range(300), "vector": [[1.0] * 64] * 300})
    items = pa.table({"id": range(1000), "vector": [[0.0] * 64] * 1000})
    tracemalloc.start()
    neighbors = _find_k_nearest(queries, items, 2)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert neighbors["neighbor_id"].to_pylist() == [0, 1] * 300
    assert peak_bytes < 64 * 2**20


def test_skewed_bucket_is_split_into_bounded_query_tiles_with_all_items(spark):
    def make_vectors(count: int):
        return spark.range(count).selectExpr(
            "id", "array(0D) AS vector", "0 bucket", "0 part"
        )

    def count_tile_rows(queries: pa.Table, items: pa.Table) -> pa.Table:
        return pa.table({"queries": [len(queries)], "items": [len(items)]})

    tiles = search_tiles(
        make_vectors(35_000),
        make_vectors(7),
        count_tile_rows,
        "queries long, items long",
    ).collect()
    assert sum(tile.queries for tile in tiles) == 35_000
    assert all(tile.queries < 11_000 and tile.items == 7 for tile in tiles)
