"""Jobs that write reports and exports for users and downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.functions.records import RECORD_ID
from cursorsift.jobs.ingest import quarantine, read_once
from cursorsift.models.blend import fit_score_blend
from cursorsift.models.voting import build_ballots, build_greedy_ensemble, count_votes
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.evaluation import (
    audit_submissions,
    latest_scores,
    submission_outcomes,
    rank_submissions,
    score_submission,
    threshold_classify,
)
from cursorsift.operators.feature_statistics import REPORT_FEATURES, class_report
from cursorsift.operators.features import extract_features
from cursorsift.operators.records import encode_records, validate_flagged_ids
from cursorsift.schema import TRAINING_SET
from cursorsift.sources.storage import materialize, move_aside_existing
from cursorsift.sources.tables import read_table, small_table, write_table
from cursorsift.sources.text import (
    read_lines,
    read_plain,
    read_records,
    write_record_files,
)
from cursorsift.sources.verdicts import export_predictions, read_flagged_ids


def explore_training_set(
    spark: SparkSession, input_path: str, output_folder: str
) -> DataFrame:
    """Write a ``report`` comparing human and machine features in the labelled records."""
    records = read_records(spark, input_path, TRAINING_SET)
    report = class_report(extract_features(records, REPORT_FEATURES))
    return write_table(report, f"{output_folder}/report")


def score_submissions(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write the submission ``ranking`` and an ``audit`` of null, duplicate and unknown ids."""
    submissions = read_table(spark, input_folder, "submissions")
    audit = audit_submissions(submissions, read_table(spark, input_folder, "attempts"))
    ranking = rank_submissions(write_table(audit, f"{output_folder}/audit"))
    return write_table(ranking, f"{output_folder}/ranking")


def score_flagged_file(
    spark: SparkSession, flagged_path: str, labeled_path: str, output_folder: str
) -> DataFrame:
    """Evaluate flagged ids against labelled records and write the ``score``.

    Each input may be a file or a folder. Also writes misclassified and unknown ids to ``mistakes``,
    partitioned by outcome, and invalid lines from both inputs to ``quarantine``.
    """
    flagged = validate_flagged_ids(read_lines(spark, flagged_path))
    labeled = read_plain(spark, labeled_path, TRAINING_SET)
    labels, invalid_lines = read_once(
        labeled, lambda records: records.select("traj_id", "label", "fault")
    )
    flagged_lines = derive(flagged, dataset="'flagged'", delivery="1").select(
        invalid_lines.columns
    )
    quarantine(invalid_lines.union(flagged_lines), output_folder)

    flagged_counts = summarize(flagged, ["traj_id", "error"], n_lines="count(*)")
    outcomes = materialize(submission_outcomes(flagged_counts, labels))
    mistakes = outcomes.where("outcome IN ('false_alarm', 'miss', 'unknown')")
    write_table(
        mistakes.select("traj_id", "outcome"), f"{output_folder}/mistakes", "outcome"
    )
    return write_table(score_submission(outcomes), f"{output_folder}/score")


def vote_submissions(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Greedily ensemble submissions; write the ``steps`` and the best step's ``flagged`` ids."""
    submissions = read_table(spark, input_folder, "submissions")
    votes = materialize(
        build_ballots(submissions, read_table(spark, input_folder, "attempts"))
    )
    submission_names = [
        name for (name,) in submissions.select("submission").distinct().collect()
    ]
    steps = build_greedy_ensemble(votes, submission_names)

    best = max(steps, key=lambda step: step.score, default=None)
    members = (
        [step.submission for step in steps[: steps.index(best) + 1]] if best else []
    )
    flagged = votes.where(count_votes(members) >= (best.quorum if best else 1))
    flagged.selectExpr("string(traj_id)").write.text(
        move_aside_existing(spark, f"{output_folder}/flagged")
    )

    rows = [
        (
            i,
            s.submission,
            s.quorum,
            float(s.score),
            float(s.holdout_score),
            s.flagged,
            s is best,
        )
        for i, s in enumerate(steps, 1)
    ]
    schema = (
        "step int, submission string, quorum int, score double, holdout_score double, "
        "flagged bigint, is_best boolean"
    )
    return write_table(small_table(spark, rows, schema), f"{output_folder}/steps")


def blend_scores(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Fit a logistic blend of the detectors; write its ``weights`` and per-attempt ``scores``."""
    detector_scores, attempts, detectors = (
        read_table(spark, input_folder, name)
        for name in ("detector_scores", "attempts", "detectors")
    )
    weights, blended_scores = fit_score_blend(
        latest_scores(detector_scores), attempts, detectors
    )
    write_table(blended_scores, f"{output_folder}/scores")
    return write_table(weights, f"{output_folder}/weights")


def export_detector_verdicts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Write each detector's final ``verdicts`` and ``flagged`` ids; return the ids as read back."""
    scores = latest_scores(read_table(spark, input_folder, "detector_scores"))
    export_predictions(
        threshold_classify(scores), output_folder, table_format, per="detector_id"
    )
    return read_flagged_ids(spark, output_folder, per_detector=True)


def export_attempt_lines(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Export attempts as deliveries in ``lines``, with skipped rows and reasons in ``left_out``."""
    encoded = encode_records(read_table(spark, input_folder, "attempts"))
    write_table(
        encoded.where("reason IS NOT NULL").drop("line"), f"{output_folder}/left_out"
    )
    exported = write_record_files(
        encoded.where("reason IS NULL"), f"{output_folder}/lines"
    )
    return exported.selectExpr(f"{RECORD_ID} AS traj_id", "dataset", "line")
