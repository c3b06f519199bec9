"""Performance regression tests for end-to-end jobs, using synthetic paths and files."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from cursorsift.jobs import batch_scoring, promotion
from cursorsift.models import boosting, trees
from cursorsift.models.detector import train
from cursorsift.models.routing import Node
from cursorsift.models.validation import build_training_table
from cursorsift.operators.features import extract_features
from cursorsift.sources.text import read_records
from cursorsift.streaming.attempts import LiveVerdicts
from tests.builders import (
    MAX_COORDINATE,
    make_attempts,
    write_delivery_file,
    make_labeled_paths,
    record,
    write_tables,
)
from tests.comparison import get_physical_plan, tuples
from tests.small_models import SMALL_BOOSTED, SMALL_FOREST

PATHS, LABELS = make_labeled_paths(seed=3, count=80)
TINY_FOREST = replace(SMALL_FOREST, trees=2, max_depth=2)


@pytest.fixture(scope="module")
def table(spark):
    return build_training_table(make_attempts(spark, PATHS, LABELS), SMALL_BOOSTED)


@pytest.fixture
def batched_only(monkeypatch):
    """Remove `with_motion` so that non-batched feature extraction fails."""
    monkeypatch.delattr("cursorsift.operators.features.with_motion")


def test_batched_features_match_unbatched_exactly(spark):
    rng = random.Random(5)
    random_paths = [
        [
            tuple(rng.randint(-bound, bound) for _ in "xyt")
            for _ in range(rng.randrange(12))
        ]
        for bound in (1, 20, MAX_COORDINATE) * 200
    ]
    edge_cases = [
        None,
        [],
        [(1, None, 2)],
        [(0, 0, 0), (None, 1, 1), (3, 4, 2**62), (5, 4, 2**62 + 1)],
    ]
    attempts = make_attempts(spark, [*edge_cases, *PATHS, *random_paths]).coalesce(1)
    for df in (attempts, attempts.where("traj_id < 3")):
        unbatched = extract_features(df)
        batched = extract_features(df, batched=True)
        assert batched.dtypes == unbatched.dtypes and tuples(batched) == tuples(
            unbatched
        )


def test_training_table_uses_batched_extraction(spark, batched_only):
    assert build_training_table(
        make_attempts(spark, PATHS, LABELS), TINY_FOREST
    ).count() == len(PATHS)


def test_boosted_scoring_avoids_interpreted_tree_traversal(table):
    scored = train(table, replace(SMALL_BOOSTED, trees=2, max_depth=2)).add_score(table)
    assert "lambdafunction" not in get_physical_plan(scored)
    assert scored.where("human_score BETWEEN 0.4 AND 0.6").count() == len(PATHS)


def test_routing_does_not_inline_tree_in_plan(spark):
    tree = [Node(0, 0, 1.234567, 1, 2), Node(1), Node(1)]
    routed = spark.range(3).select(
        boosting._leaves([tree], expr("array(double(id))"))[0]
    )
    assert "1.234567" not in get_physical_plan(routed) and tuples(routed) == [
        (1,),
        (1,),
        (2,),
    ]


def test_forest_training_caches_node_ids(table):
    assert train(table, TINY_FOREST).model.getCacheNodeIds()


@pytest.fixture
def files(tmp_path):
    write_delivery_file(
        tmp_path / "in", "train", 1, list(map(record, range(len(PATHS)), PATHS, LABELS))
    )
    return write_delivery_file(
        tmp_path / "in", "later", 1, list(map(record, range(len(PATHS)), PATHS))
    )


def test_promotion_uses_batched_extraction(spark, tmp_path, batched_only):
    attempts = [
        (i, "train", path, 9.0, 16.0, LABELS[i]) for i, path in enumerate(PATHS)
    ]
    tables = write_tables(tmp_path / "in", attempts=attempts, label_reviews=[])
    result = promotion.retrain_and_promote(
        spark, tables, str(tmp_path / "out"), TINY_FOREST
    )
    assert result.count() == len(PATHS)


def test_streaming_scoring_uses_batched_extraction(
    spark, table, tmp_path, batched_only
):
    forest = train(table, TINY_FOREST)
    forest.save(spark, str(tmp_path / "model"))
    scorer = LiveVerdicts(spark, str(tmp_path / "live"), str(tmp_path / "model"))
    attempts_with_log = make_attempts(spark, PATHS).selectExpr("*", "points AS log")
    scores = scorer.describe(attempts_with_log, ["traj_id", "log"]).select(
        "traj_id", "human_score"
    )
    assert tuples(scores) == tuples(forest.add_score(table).select(scores.columns))


def test_read_nodes_does_not_copy_tree_into_each_row(spark, table, tmp_path):
    train(table, TINY_FOREST).save(spark, str(tmp_path))
    plan_lines = get_physical_plan(trees.read_nodes(spark, str(tmp_path))).splitlines()
    tree_inputs = [
        line for line in plan_lines if line.startswith("Input") and "nodes#" in line
    ]
    assert tree_inputs and all(line.startswith("Input [2]") for line in tree_inputs)


def test_read_records_partition_count_matches_default_parallelism(spark, files):
    records = read_records(spark, files, "train")
    assert records.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert records.count() == len(PATHS)


def test_delivery_scoring_uses_batched_extraction(spark, files, tmp_path, batched_only):
    output_dir = str(tmp_path / "out")
    predictions = batch_scoring.score_deliveries(
        spark, files, output_dir, "later", TINY_FOREST
    )
    assert predictions.count() == len(PATHS)


def test_points_are_decoded_without_trimming_the_line(spark, tmp_path):
    lines = ["1 1,2,3;4,5,6; 9,9 1", "2 1,2,3;4,5,6 9,9 1", "  \r"]
    records = read_records(spark, write_delivery_file(tmp_path, "train", 1, lines))
    assert "trim(" not in get_physical_plan(records).replace("ltrim(", "")
    assert [row.points for row in records.collect()] == [[(1, 2, 3), (4, 5, 6)]] * 2
