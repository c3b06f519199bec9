"""Test jobs that read plain-text record files. The malformed lines are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from cursorsift import cli
from cursorsift.jobs import reports
from cursorsift.models.detector import Detector
from cursorsift.models.validation import build_training_table
from cursorsift.operators.features import extract_features
from cursorsift.sources.text import scan_labeled, scan_unlabeled
from tests.builders import make_labeled_paths, record
from tests.comparison import assert_same_rows, f_score, tuples
from tests.small_models import SMALL_BOOSTED, SMALL_FOREST

PRESETS = (replace(SMALL_BOOSTED, trees=2, max_depth=2), SMALL_FOREST)
TEST_PATHS, TEST_LABELS = make_labeled_paths(seed=3, count=40)


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> dict[str, str]:
    input_dir = tmp_path_factory.mktemp("plain")
    paths, labels = make_labeled_paths(seed=2, count=150)
    contents = {
        "train": [
            record(i, path, labels[i] ^ (i % 13 == 0)) for i, path in enumerate(paths)
        ],
        "may": [record(i, path) for i, path in enumerate(TEST_PATHS)],
        "answers": [
            record(i, *sample) for i, sample in enumerate(zip(TEST_PATHS, TEST_LABELS))
        ],
    }
    for name, lines in contents.items():
        (input_dir / f"{name}.txt").write_bytes(
            "\r\n".join([*lines, "junk", ""]).encode()
        )
    return {name: str(input_dir / f"{name}.txt") for name in contents}


def test_score_flagged_file_accounts_for_every_line(spark, tmp_path):
    labels = [(1, 0), (2, 0), (3, 1), (4, 1), (5, 1), ("05", 0), (6, 0), (7, 0)]
    labeled_lines = [record(traj_id, [(1, 1, 1)], label) for traj_id, label in labels]
    (tmp_path / "truth.txt").write_text("\n".join([*labeled_lines, "8 junk"]))
    (tmp_path / "ids.txt").write_bytes(b"1\r\n001\n2\n\n\r\n3\n8\n 4\n-4\n" + b"4" * 19)
    score = reports.score_flagged_file(
        spark, str(tmp_path / "ids.txt"), str(tmp_path / "truth.txt"), str(tmp_path)
    )

    assert_same_rows(
        tuples(score), [(10, 2, 3, 1, 4, 1, 2, 1, 2, 2, 2 / 3, 0.5, 1000 / 17)]
    )
    errors_by_id = dict(tuples(spark.read.parquet(str(tmp_path / "mistakes"))))
    assert errors_by_id == {3: "false_alarm", 6: "miss", 7: "miss", 8: "unknown"}
    quarantine_counts = (
        spark.read.parquet(str(tmp_path / "quarantine")).groupBy("dataset").count()
    )
    assert dict(tuples(quarantine_counts)) == {"flagged": 3, "train": 1}


def test_cli_detects_and_scores_files_end_to_end(spark, files, tmp_path):
    cli.main(["detect-files", files["train"], files["may"], str(tmp_path)])
    cli.main(
        [
            "score-flagged",
            str(tmp_path / "flagged"),
            files["answers"],
            str(tmp_path / "out"),
        ]
    )
    predictions = (
        spark.read.parquet(str(tmp_path / "verdicts")).orderBy("traj_id").toPandas()
    )
    score = spark.read.parquet(str(tmp_path / "out" / "score")).first().score
    assert (
        score == pytest.approx(f_score(TEST_LABELS, predictions.predicted_label))
        and score > 60
    )
