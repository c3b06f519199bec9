"""Detector evaluation against ground-truth labels. Machine is the positive class throughout.

The operators share three inputs:

* ``scores``: one ``human_score`` per ``detector_id`` and ``traj_id``, from ``latest_scores``;
* ``attempts``: ``traj_id`` and ``label``; labels other than 0 and 1 are ignored;
* ``detectors``: ``detector_id`` and the ``threshold`` below which it flags an attempt.

An attempt that a detector has not scored counts as not flagged. Scores are joined to labels on
``traj_id``, and data keyed by detector is pre-aggregated before it is shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode_outer, expr, pandas_udf

from cursorsift.functions.arrays import any_adjacent_pair
from cursorsift.functions.attempts import FOLDS, IS_LABELED, PATH, fold_index
from cursorsift.functions.metrics import (
    HAS_USABLE_SCORE,
    RECALL_THRESHOLD,
    f_score,
    precision,
    recall,
    predict_label,
)
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.ordering import with_running_totals
from cursorsift.operators.skew import broadcast_if_small
from cursorsift.schema import HUMAN, MACHINE

ALL_FOLDS = -1

# Both sets of aggregates need a label column; FLAGGED_COUNTS also needs a score and a threshold.
CLASS_COUNTS = {
    "machines": f"count_if(label = {MACHINE})",
    "humans": f"count_if(label = {HUMAN})",
}
FLAGGED_COUNTS = {
    "tp": f"count_if(human_score < threshold AND label = {MACHINE})",
    "fp": f"count_if(human_score < threshold AND label = {HUMAN})",
}


def assign_folds(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Add a deterministic validation ``fold`` that is stable when rows are added or removed."""
    return derive(df, fold=fold_index(n_folds))


def threshold_classify(
    scored: DataFrame, threshold: float = RECALL_THRESHOLD
) -> DataFrame:
    """Add ``predicted_label``. A score outside 0..1 is set to null and gets no prediction."""
    cleaned = scored.withColumn(
        "human_score", expr(f"if({HAS_USABLE_SCORE}, human_score, NULL)")
    )
    return derive(cleaned, predicted_label=predict_label(threshold))


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score per detector and attempt, taking the lowest on timestamp ties."""
    return summarize(
        score_log.where(HAS_USABLE_SCORE),
        ["detector_id", "traj_id"],
        human_score="max_by(human_score, struct(scored_at, -human_score))",
    )


def _ground_truth(attempts: DataFrame) -> DataFrame:
    return attempts.select("traj_id", "label").where(IS_LABELED)


def with_thresholds(scores: DataFrame, detectors: DataFrame) -> DataFrame:
    """Join each score to its detector's ``threshold``, dropping scores from unknown detectors."""
    thresholds = broadcast_if_small(detectors.select("detector_id", "threshold"))
    return scores.join(thresholds, "detector_id")


def _with_class_counts(df: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add the overall ``machines`` and ``humans`` counts as scalar subqueries."""
    class_counts = summarize(attempts, [], **CLASS_COUNTS)
    return df.withColumns(
        {name: class_counts.select(name).scalar() for name in CLASS_COUNTS}
    )


def confusion_counts(
    scores: DataFrame, attempts: DataFrame, detectors: DataFrame
) -> DataFrame:
    """Return the confusion matrix and the number of unscored attempts for each detector."""
    labeled_scores = with_thresholds(
        scores.join(_ground_truth(attempts), "traj_id"), detectors
    )
    counts = summarize(
        labeled_scores, ["detector_id"], **FLAGGED_COUNTS, scored="count(*)"
    )
    filled_counts = (
        detectors.select("detector_id").join(counts, "detector_id", "left").fillna(0)
    )
    return _with_class_counts(filled_counts, attempts).selectExpr(
        "detector_id",
        "tp",
        "fp",
        "machines - tp AS fn",
        "humans - fp AS tn",
        "machines + humans - scored AS unscored",
    )


def precision_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision`` and ``recall`` to rows with ``tp``, ``fp`` and ``fn``."""
    return derive(counts, precision=precision(), recall=recall())


def weighted_f_score(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and the precision-weighted ``score`` from 0 to 100."""
    return derive(precision_recall(counts), score=f_score())


def scores_by_fold(
    scores: DataFrame, attempts: DataFrame, detectors: DataFrame
) -> DataFrame:
    """Compute precision, recall and score per detector and fold. Fold -1 covers all attempts."""

    def rollup_by_fold(
        df: DataFrame, group_cols: Sequence[str], aggregates: dict
    ) -> DataFrame:
        per_fold = summarize(
            derive(df, own_fold=fold_index()), [*group_cols, "own_fold"], **aggregates
        )
        exploded = derive(per_fold, fold=f"explode(array(own_fold, {ALL_FOLDS}))")
        return summarize(
            exploded,
            [*group_cols, "fold"],
            **{name: f"sum({name})" for name in aggregates},
        )

    labels = _ground_truth(attempts)
    labeled_scores = with_thresholds(scores.join(labels, "traj_id"), detectors)
    flagged_counts = rollup_by_fold(labeled_scores, ["detector_id"], FLAGGED_COUNTS)
    class_counts = rollup_by_fold(labels, [], CLASS_COUNTS)

    fold_expr = f"explode(sequence({ALL_FOLDS}, {FOLDS - 1})) AS fold"
    grid = detectors.selectExpr("detector_id", fold_expr)
    counts = grid.join(flagged_counts, ["detector_id", "fold"], "left").join(
        class_counts, "fold", "left"
    )
    metrics = weighted_f_score(derive(counts.fillna(0), fn="machines - tp"))
    return metrics.select("detector_id", "fold", "precision", "recall", "score")


def threshold_sweep(
    scores: DataFrame, attempts: DataFrame, detectors: DataFrame
) -> DataFrame:
    """Compute confusion counts, metrics and rank per detector for thresholds from 1% to 100%.

    Each score is binned at the lowest threshold that flags it, and cumulative sums over the 100
    bins give the counts per threshold. Ties rank the lower threshold first.
    """
    nearest_pct = "int(rint(human_score * 100))"
    min_threshold_pct = f"{nearest_pct} + if(human_score < {nearest_pct} / 100, 0, 1)"
    bin_counts = summarize(
        derive(
            scores.join(_ground_truth(attempts), "traj_id"),
            threshold_pct=min_threshold_pct,
        ),
        ["detector_id", "threshold_pct"],
        **CLASS_COUNTS,
    )
    grid = detectors.selectExpr(
        "detector_id", "explode(sequence(1, 100)) AS threshold_pct"
    )
    cumulative_window = "OVER (PARTITION BY detector_id ORDER BY threshold_pct)"
    flagged_counts = grid.join(bin_counts, grid.columns, "left").selectExpr(
        *grid.columns,
        f"coalesce(sum(machines) {cumulative_window}, 0) AS tp",
        f"coalesce(sum(humans) {cumulative_window}, 0) AS fp",
    )
    counts = _with_class_counts(flagged_counts, attempts).selectExpr(
        *flagged_counts.columns, "machines - tp AS fn", "humans - fp AS tn"
    )
    rank_expr = "row_number() OVER (PARTITION BY detector_id ORDER BY score DESC, threshold_pct)"
    return derive(weighted_f_score(counts), score_rank=rank_expr)


def precision_recall_curve(scores: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute each detector's precision-recall curve, using its distinct scores as inclusive cutoffs."""
    labeled_scores = scores.join(_ground_truth(attempts), "traj_id").withColumnRenamed(
        "human_score", "cut"
    )
    cutoff_counts = summarize(
        labeled_scores, ["detector_id", "cut"], **CLASS_COUNTS, cuts="1L"
    )
    running_totals = with_running_totals(
        cutoff_counts, ["detector_id"], ["cut"], ["cuts", "machines", "humans"]
    )
    flagged_counts = running_totals.selectExpr(
        "detector_id",
        "cuts_so_far AS cut_no",
        "cut",
        "machines_so_far AS tp",
        "humans_so_far AS fp",
    )
    counts = _with_class_counts(flagged_counts, attempts)
    curve = weighted_f_score(
        counts.selectExpr(*flagged_counts.columns, "machines - tp AS fn")
    )
    best_cutoffs = summarize(
        curve,
        ["detector_id"],
        cut_no="max_by(cut_no, struct(score, -cut_no))",
        is_best="true",
    )
    return curve.join(best_cutoffs, ["detector_id", "cut_no"], "left").fillna(
        {"is_best": False}
    )


def score_calibration(
    scores: DataFrame, attempts: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed fraction of humans per detector and score bin."""
    labeled_scores = scores.join(_ground_truth(attempts), "traj_id")
    return summarize(
        derive(labeled_scores, bin=f"least(int(human_score * {n_bins}), {n_bins - 1})"),
        ["detector_id", "bin"],
        attempts="count(*)",
        mean_score="avg(human_score)",
        human_share="avg(label)",
        brier="avg(pow(human_score - label, 2))",
    )


def error_slices(
    scores: DataFrame, attempts: DataFrame, detectors: DataFrame
) -> DataFrame:
    """Count each detector's errors by backtracking and path length, with subtotals marked ``all``."""
    paths = attempts.where(IS_LABELED).selectExpr(
        "traj_id", "label", f"({PATH}).x AS xs"
    )
    slice_dimensions = paths.selectExpr(
        "traj_id",
        "label",
        f"if({any_adjacent_pair('xs', 'later < earlier')}, 'yes', 'no') AS own_backtracks",
        "CASE WHEN size(xs) < 30 THEN 'short' WHEN size(xs) < 150 THEN 'medium' ELSE 'long' END"
        " AS own_band",
    )
    slices = summarize(
        with_thresholds(scores.join(slice_dimensions, "traj_id"), detectors),
        ["detector_id", "own_backtracks", "own_band"],
        attempts="count(*)",
        false_alarms=FLAGGED_COUNTS["fp"],
        misses=f"count_if(human_score >= threshold AND label = {MACHINE})",
    )
    slices = derive(slices, backtracks="explode(array(own_backtracks, 'all'))")
    slices = derive(slices, length_band="explode(array(own_band, 'all'))")
    subtotals = summarize(
        slices,
        ["detector_id", "backtracks", "length_band"],
        attempts="sum(attempts)",
        false_alarms="sum(false_alarms)",
        misses="sum(misses)",
    )
    return derive(subtotals, error_rate="(false_alarms + misses) / attempts")


def detector_agreement(scores: DataFrame, detectors: DataFrame) -> DataFrame:
    """Compute agreement counts and Cohen's kappa per detector pair, over the attempts both scored.

    Attempts are first aggregated by prediction pattern, so only distinct patterns are exploded
    into pairs.
    """
    predictions = summarize(
        with_thresholds(scores, detectors),
        ["traj_id"],
        pattern="sort_array(collect_list(struct(detector_id, human_score < threshold AS flags)))",
    )
    pattern_counts = summarize(predictions, ["pattern"], n="count(*)")
    pairs = (
        pattern_counts.selectExpr("n", "pattern", "inline(pattern) AS (detector_a, a)")
        .selectExpr("n", "detector_a", "a", "inline(pattern) AS (detector_b, b)")
        .where("detector_a < detector_b")
    )
    agreement_counts = summarize(
        pairs,
        ["detector_a", "detector_b"],
        n_both="sum(if(a AND b, n, 0))",
        only_a="sum(if(a AND NOT b, n, 0))",
        only_b="sum(if(b AND NOT a, n, 0))",
        n_neither="sum(if(a OR b, 0, n))",
    )
    kappa_expr = """try_divide(
        2 * (double(n_both) * n_neither - double(only_a) * only_b),
        double(n_both + only_a) * (only_a + n_neither)
            + double(n_both + only_b) * (only_b + n_neither)
    )"""
    return derive(agreement_counts, kappa=kappa_expr)


def score_confidence_interval(
    counts: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 20_000,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the score of each ``confusion_counts`` row.

    A resample's score depends only on its four confusion counts, which are multinomial. Sampling
    them directly is equivalent to resampling attempts, at a cost independent of their number.
    """

    @pandas_udf("array<array<bigint>>")
    def resample_counts(observed: pd.Series) -> pd.Series:
        def sample_multinomial(cell_counts: np.ndarray) -> list:
            n_attempts = cell_counts.sum()
            rng = np.random.default_rng(seed)
            return rng.multinomial(
                n_attempts, cell_counts / max(n_attempts, 1), n_resamples
            ).tolist()

        return observed.map(sample_multinomial)

    resamples = counts.select(
        "detector_id",
        expr(f"{f_score()} AS score"),
        explode_outer(resample_counts(array("tp", "fp", "fn", "tn"))).alias("cells"),
    )
    resampled_score = f_score("cells[0]", "cells[1]", "cells[2]")
    tail_prob = (1 - confidence_level) / 2
    return summarize(
        resamples,
        ["detector_id", "score"],
        score_low=f"percentile({resampled_score}, {tail_prob!r}D)",
        score_high=f"percentile({resampled_score}, {1 - tail_prob!r}D)",
    )


def submission_outcomes(entries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return (traj_id, n_lines, outcome) for each submission entry and omitted labelled attempt.

    ``entries`` holds ``n_lines`` per ``traj_id``, or per ``error`` for lines without an id.
    """
    outcome_expr = f"""CASE
        WHEN error IS NOT NULL THEN 'faulty'
        WHEN traj_id IS NULL THEN 'blank'
        WHEN label IS NULL THEN 'unknown'
        WHEN n_lines IS NULL THEN if(label = {MACHINE}, 'miss', 'pass')
        ELSE if(label = {MACHINE}, 'hit', 'false_alarm')
    END"""
    joined = entries.join(_ground_truth(attempts), "traj_id", "full")
    return joined.selectExpr("traj_id", "n_lines", f"{outcome_expr} AS outcome")


def score_submission(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``submission_outcomes`` into one row of line counts, confusion counts and metrics."""
    outcome_by_column = {
        "unknown_ids": "unknown",
        "tp": "hit",
        "fp": "false_alarm",
        "fn": "miss",
        "tn": "pass",
    }
    counts = summarize(
        outcomes.withColumnRenamed("n_lines", "n"),
        [],
        n_lines="sum(n)",
        n_blank="sum(n) FILTER (WHERE outcome = 'blank')",
        n_faulty="sum(n) FILTER (WHERE outcome = 'faulty')",
        n_repeated="sum(n - 1) FILTER (WHERE traj_id IS NOT NULL)",
        listed="count(traj_id) FILTER (WHERE n > 0)",
        **{
            name: f"count_if(outcome = '{outcome}')"
            for name, outcome in outcome_by_column.items()
        },
    )
    return weighted_f_score(counts.fillna(0))


def audit_submissions(submissions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each submission's null, duplicate and unknown ids, and its ``tp``, ``fp`` and ``fn``."""
    entries = summarize(submissions, ["submission", "traj_id"], copies="count(*)")
    known_attempts = attempts.selectExpr("traj_id", "label", "true AS known")
    counts = summarize(
        entries.join(known_attempts, "traj_id", "left"),
        ["submission"],
        null_ids="sum(if(traj_id IS NULL, copies, 0))",
        repeated_ids="sum(if(traj_id IS NULL, 0, copies - 1))",
        listed="count(traj_id)",
        unknown_ids="count(traj_id) - count(known)",
        tp=CLASS_COUNTS["machines"],
        fp=CLASS_COUNTS["humans"],
    )
    return _with_class_counts(counts, attempts).selectExpr(
        *counts.columns, "machines - tp AS fn"
    )


def rank_submissions(audit: DataFrame) -> DataFrame:
    """Score and rank each submission in the output of ``audit_submissions``. Ties share a rank."""
    scored = weighted_f_score(audit.drop("null_ids", "repeated_ids"))
    return derive(scored, score_rank="rank() OVER (ORDER BY score DESC)")
