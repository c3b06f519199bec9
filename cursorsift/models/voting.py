"""Voting ensembles of submissions, built by greedy forward selection (Caruana 2004).

Attempts are pre-aggregated by *ballot*: the set of submissions that flag them. Every candidate
ensemble is evaluated from those counts, so the submissions are read once, and only totals per
submission and vote count are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, array_intersect, explode, lit, size

from cursorsift.models.validation import HOLDOUT_FOLD
from cursorsift.operators.columns import summarize
from cursorsift.operators.evaluation import assign_folds
from cursorsift.schema import HUMAN, MACHINE
from cursorsift.sources.storage import materialize

_COUNT_AGGREGATES = {
    "fitting_machines": f"count_if(label = {MACHINE} AND fold != {HOLDOUT_FOLD})",
    "fitting_humans": f"count_if(label = {HUMAN} AND fold != {HOLDOUT_FOLD})",
    "holdout_machines": f"count_if(label = {MACHINE} AND fold = {HOLDOUT_FOLD})",
    "holdout_humans": f"count_if(label = {HUMAN} AND fold = {HOLDOUT_FOLD})",
    "attempts": "count(*)",
}


class EnsembleStep(NamedTuple):
    """One selection step: the added submission and the ensemble's resulting quorum and metrics."""

    submission: str
    quorum: int
    score: Fraction
    holdout_score: Fraction
    flagged: int


def build_ballots(submissions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each attempt's id, label, fold and ``ballot`` (the submissions that flag it)."""
    submissions_by_id = summarize(
        submissions, ["traj_id"], lists="sort_array(collect_set(submission))"
    )
    joined = assign_folds(attempts.select("traj_id", "label")).join(
        submissions_by_id, "traj_id", "left"
    )
    return joined.selectExpr(
        "traj_id", "label", "fold", "coalesce(lists, array()) AS ballot"
    )


def count_votes(members: Sequence[str]) -> Column:
    """Count the ensemble members present in the ``ballot`` column."""
    return size(array_intersect("ballot", lit(list(members)).cast("array<string>")))


def _exact_f_score(tp: int, fp: int, n_machines: int) -> Fraction:
    return Fraction(500 * tp, max(3 * (tp + fp) + 2 * n_machines, 1))


def _candidate_steps(
    ballot_counts: DataFrame, members: list[str], candidates: list[str]
) -> Iterator[EnsembleStep]:
    """Yield a step for every combination of candidate and quorum, ordered by name, then quorum."""
    # Append a null sentinel whose group holds the totals over all attempts.
    submission_col = explode(array_append("ballot", lit(None))).alias("lister")
    exploded = ballot_counts.select(
        submission_col, count_votes(members).alias("votes"), *_COUNT_AGGREGATES
    )
    histograms = {
        name: np.zeros((len(members) + 2, len(_COUNT_AGGREGATES)), int)
        for name in (None, *candidates)
    }
    for submission, n_votes, *sums in (
        exploded.groupBy("lister", "votes").sum(*_COUNT_AGGREGATES).collect()
    ):
        if submission in histograms:
            histograms[submission][n_votes] = sums

    train_machines, _, holdout_machines, _, _ = histograms[None].sum(axis=0).tolist()
    for name in candidates:
        for quorum in range(1, len(members) + 2):
            flagged_counts = (
                histograms[None][quorum:].sum(axis=0) + histograms[name][quorum - 1]
            )
            tp, fp, holdout_tp, holdout_fp, n_flagged = flagged_counts.tolist()
            holdout_score = _exact_f_score(holdout_tp, holdout_fp, holdout_machines)
            yield EnsembleStep(
                name,
                quorum,
                _exact_f_score(tp, fp, train_machines),
                holdout_score,
                n_flagged,
            )


def build_greedy_ensemble(
    ballots: DataFrame, names: Sequence[str]
) -> list[EnsembleStep]:
    """Add all named submissions one at a time, picking the best submission and quorum at each step.

    ``ballots`` comes from ``build_ballots``. The holdout fold is never used for selection. Scores
    are exact fractions, and ties are broken by name and then by the lowest quorum.
    """
    ballot_counts = materialize(summarize(ballots, ["ballot"], **_COUNT_AGGREGATES))
    steps: list[EnsembleStep] = []
    for _ in names:
        members = [step.submission for step in steps]
        candidates = _candidate_steps(
            ballot_counts, members, sorted(set(names) - set(members))
        )
        steps.append(max(candidates, key=lambda step: step.score))
    return steps
