"""Test batch job outputs, idempotency and crash recovery."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from cursorsift import cli
from cursorsift.jobs import batch_scoring, reports
from cursorsift.jobs.label_merge import ReviewedAttempts
from cursorsift.models.detector import Detector
from cursorsift.operators.records import validate_records
from cursorsift.plans import records_sql
from cursorsift.sources.tables import read_table
from tests.builders import write_delivery_file, make_labeled_paths, read_rows, record
from tests.comparison import assert_same_rows, run_sql, tuples
from tests.failures import SimulatedCrash, stop_before_publishing
from tests.odd_rows import NOON
from tests.small_models import SMALL_FOREST

TEST_PATHS, TEST_LABELS = make_labeled_paths(seed=3, count=60)


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> str:
    """Write a training set and three 20-record test deliveries, with one synthetic malformed line per dataset."""
    input_dir = tmp_path_factory.mktemp("files")
    train_lines = [
        record(i, *sample)
        for i, sample in enumerate(zip(*make_labeled_paths(seed=2, count=120)))
    ]
    write_delivery_file(input_dir, "train", 1, [*train_lines, "id points target label"])
    test_lines = [record(i, path) for i, path in enumerate(TEST_PATHS)]
    write_delivery_file(input_dir, "fresh", 1, test_lines[:20], end="\r\n")
    write_delivery_file(
        input_dir, "fresh", 2, ["", "7 1,2,3;4,", *test_lines[20:40]], end="\r\n"
    )
    return write_delivery_file(input_dir, "fresh", 10, test_lines[40:])


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )


def test_scoring_resumes_without_retraining_data_loss_or_duplicates(
    spark, files, tmp_path
):
    job_args = (spark, files, str(tmp_path), "fresh", SMALL_FOREST)
    with stop_before_publishing("deliveries/2"), pytest.raises(SimulatedCrash):
        batch_scoring.score_deliveries(*job_args)
    assert (tmp_path / "verdicts" / "delivery=2").exists()
    assert batch_scoring.read_finished_predictions(spark, str(tmp_path)).count() == 20
    committed_files = set((tmp_path / "verdicts" / "delivery=1").iterdir())

    with mock.patch.object(
        batch_scoring, "fit_and_save", side_effect=AssertionError("refitted")
    ):
        resumed = tuples(batch_scoring.score_deliveries(*job_args))
    uninterrupted = batch_scoring.score_deliveries(
        spark, files, str(tmp_path / "other"), *job_args[3:]
    )

    assert set((tmp_path / "verdicts" / "delivery=1").iterdir()) == committed_files
    assert_same_rows(resumed, tuples(uninterrupted))
    assert sorted(row[:3] for row in resumed) == [
        ((1, 2, 10)[i // 20], i, len(path)) for i, path in enumerate(TEST_PATHS)
    ]


def test_review_merge_tolerates_reordering_duplicates_and_crashes(
    spark, odd_tables, tmp_path
):
    attempts = read_table(spark, odd_tables, "attempts")
    reviews = read_table(spark, odd_tables, "label_reviews")
    newer_reviews = reviews.where(
        f"reviewed_at > TIMESTAMP_NTZ'{NOON + timedelta(hours=1)}'"
    )
    older_reviews = reviews.where(
        f"reviewed_at <= TIMESTAMP_NTZ'{NOON + timedelta(hours=2)}'"
    )

    store = ReviewedAttempts(spark, str(tmp_path))
    store.add_attempts(attempts)
    with stop_before_publishing("attempts/commits"), pytest.raises(SimulatedCrash):
        store.apply(newer_reviews)
    store.apply(newer_reviews)
    store.add_attempts(attempts)
    store.apply(older_reviews)

    expected = run_sql(odd_tables, records_sql.MERGE_LABEL_REVIEWS).drop("changed")
    without_labels = attempts.drop("label")
    assert_same_rows(
        tuples(store.read().select(expected.column_names)), tuples(expected)
    )
    assert_same_rows(
        tuples(store.read().select(without_labels.columns)), tuples(without_labels)
    )
    rejected = store.rejected().where("review_id < 0").select("review_id", "reason")
    assert sorted(tuples(rejected)) == [(-7, "unknown_attempt"), (-6, "bad_label")]


def test_every_attempt_is_exported_or_reported_as_skipped(spark, odd_tables, tmp_path):
    exported = reports.export_attempt_lines(spark, odd_tables, str(tmp_path))
    skip_reasons = dict(
        tuples(spark.read.parquet(str(tmp_path / "left_out")).drop("dataset"))
    )
    assert exported.count() + len(skip_reasons) == len(
        read_rows(odd_tables, "attempts")
    )
    assert [skip_reasons[i] for i in (2, 102, 104)] == [
        "no_points",
        "no_target",
        "no_label",
    ]


def test_submission_audit_counts_null_duplicate_and_unknown_ids(
    spark, odd_tables, tmp_path
):
    reports.score_submissions(spark, odd_tables, str(tmp_path))
    audit = {
        row.submission: row
        for row in spark.read.parquet(str(tmp_path / "audit")).collect()
    }
    assert (
        audit["only nulls"].null_ids
        == audit[""].repeated_ids
        == audit[" "].unknown_ids
        == 1
    )


def test_cli_runs_named_query(spark, odd_tables, tmp_path):
    cli.main(["query", "assign_folds", odd_tables, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "traj_id",
        "label",
        "fold",
    ]
