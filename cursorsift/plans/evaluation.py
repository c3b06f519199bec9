"""Queries that evaluate external detector scores and submitted lists of flagged ids."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.jobs import reports
from cursorsift.operators import evaluation
from cursorsift.sources.storage import scratch_folder
from cursorsift.sources.tables import read_table


def _read_current_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.latest_scores(read_table(spark, sf_dir, "detector_scores"))


def _read_inputs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    attempts, detectors = (
        read_table(spark, sf_dir, name) for name in ("attempts", "detectors")
    )
    return _read_current_scores(spark, sf_dir), attempts, detectors


def threshold_classify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every logged score with its predicted label at threshold 0.87."""
    score_log = read_table(spark, sf_dir, "detector_scores")
    return evaluation.threshold_classify(
        score_log.select("traj_id", "detector_id", "scored_at", "human_score")
    )


def export_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each detector's final predictions and flagged ids, then read back the ids."""
    return reports.export_detector_verdicts(
        spark, sf_dir, scratch_folder(spark, "predictions")
    )


def assign_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each attempt to a deterministic validation fold."""
    return evaluation.assign_folds(
        read_table(spark, sf_dir, "attempts").select("traj_id", "label")
    )


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each detector's confusion matrix at its own threshold."""
    return evaluation.confusion_counts(*_read_inputs(spark, sf_dir))


def precision_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each detector's confusion counts, precision and recall."""
    return evaluation.precision_recall(confusion_counts(spark, sf_dir))


def weighted_f_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each detector's precision-weighted F-score, overall and per validation fold."""
    return evaluation.scores_by_fold(*_read_inputs(spark, sf_dir))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall over a grid of thresholds, ranked per detector."""
    return evaluation.threshold_sweep(*_read_inputs(spark, sf_dir))


def precision_recall_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each detector's full precision-recall curve and mark the best threshold."""
    attempts = read_table(spark, sf_dir, "attempts")
    return evaluation.precision_recall_curve(
        _read_current_scores(spark, sf_dir), attempts
    )


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the probability calibration of each detector's scores."""
    attempts = read_table(spark, sf_dir, "attempts")
    return evaluation.score_calibration(_read_current_scores(spark, sf_dir), attempts)


def error_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each detector's errors by path category, with subtotals."""
    return evaluation.error_slices(*_read_inputs(spark, sf_dir))


def detector_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure pairwise detector agreement to help select a diverse ensemble."""
    detectors = read_table(spark, sf_dir, "detectors")
    return evaluation.detector_agreement(_read_current_scores(spark, sf_dir), detectors)


def score_confidence_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval per detector score to distinguish gains from noise."""
    return evaluation.score_confidence_interval(confusion_counts(spark, sf_dir))


def fit_score_blend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic blend of the detectors, write the blended scores and return the weights."""
    return reports.blend_scores(spark, sf_dir, scratch_folder(spark, "blend"))


def score_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and rank the submitted lists of flagged ids."""
    return reports.score_submissions(
        spark, sf_dir, scratch_folder(spark, "submissions")
    )


def vote_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build voting ensembles of submissions and write the best one's flagged ids."""
    return reports.vote_submissions(spark, sf_dir, scratch_folder(spark, "vote"))
