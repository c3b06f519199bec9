"""Blend the scores of existing detectors with logistic regression."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from cursorsift.functions.arrays import dot, array_literal
from cursorsift.functions.attempts import IS_LABELED
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.evaluation import with_thresholds
from cursorsift.sources.storage import materialize
from cursorsift.sources.tables import small_table

# Adds L2_PENALTY / 2 times the sum of squared weights, including the intercept, to the loss.
L2_PENALTY = 1e-3

_MAX_ITERATIONS = 50

# Newton's method converges quadratically, so the error after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-7


def _probability(weights: Iterable[float]) -> str:
    return f"1 / (1 + exp(-{dot('inputs', array_literal(weights))}))"


def _gradient_and_hessian(
    labeled: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the mean log loss in one pass; zeros for empty input."""
    terms = derive(labeled, p=_probability(weights)).selectExpr(
        "*", "posexplode(inputs) AS (i, x)"
    )
    pairs = terms.where("x != 0").selectExpr(
        "*", "posexplode(slice(inputs, 1, i + 1)) AS (j, y)"
    )
    sums = summarize(
        pairs.where("y != 0"),
        ["i", "j"],
        n="count(*)",
        slope="sum((p - label) * x)",
        curvature="sum(p * (1 - p) * x * y)",
    ).toPandas()
    # Input 0 is the constant 1, so the groups with j = 0 cover all rows where input i is non-zero.
    gradient_sums = sums[sums.j == 0]
    n_rows = max(sums.n, default=1)
    gradient = np.zeros(len(weights))
    hessian = np.zeros((len(weights), len(weights)))
    gradient[gradient_sums.i] = gradient_sums.slope / n_rows
    hessian[sums.i, sums.j] = hessian[sums.j, sums.i] = sums.curvature / n_rows
    return gradient, hessian


def _minimize_log_loss(
    labeled: DataFrame, n_features: int, penalty: float
) -> list[float]:
    """Fit L2-regularized logistic regression on ``label`` and ``inputs`` with Newton's method.

    MLlib's logistic regression cannot regularize the intercept. With so few features, Newton's
    method also needs far fewer passes over the data.
    """
    weights = np.zeros(n_features)
    for _ in range(_MAX_ITERATIONS):
        gradient, hessian = _gradient_and_hessian(labeled, weights)
        step = np.linalg.solve(
            hessian + penalty * np.eye(n_features), gradient + penalty * weights
        )
        weights -= step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights.tolist()
    raise ArithmeticError(f"the blend did not converge in {_MAX_ITERATIONS} steps")


def fit_score_blend(
    scores: DataFrame,
    attempts: DataFrame,
    detectors: DataFrame,
    penalty: float = L2_PENALTY,
) -> tuple[DataFrame, DataFrame]:
    """Fit the blend and return the detector weights and each attempt's blended ``human_score``.

    Each detector's feature is its score minus 0.5, or 0 if the score is missing. The intercept is
    the weight of an extra constant feature of 1. Training collects only sums per detector pair to
    the driver.
    """
    detector_ids = sorted(
        row.detector_id for row in detectors.select("detector_id").collect()
    )

    centered_scores = summarize(
        with_thresholds(scores, detectors),
        ["traj_id"],
        given="map_from_entries(collect_list(struct(detector_id, human_score - 0.5D)))",
    )
    ids_expr = f"from_json('{detector_ids}', 'array<bigint>')"
    inputs_expr = f"array(1D) || transform({ids_expr}, id -> coalesce(try_element_at(given, id), 0D))"
    joined = attempts.select("traj_id", "label").join(
        centered_scores, "traj_id", "left"
    )
    assembled = derive(joined, scorers="map_keys(given)", inputs=inputs_expr)
    features = materialize(assembled.drop("given"))
    labeled = features.where(IS_LABELED)
    coefficients = _minimize_log_loss(labeled, 1 + len(detector_ids), penalty)

    weights = small_table(
        attempts.sparkSession,
        [
            (id_, weight, coefficients[0])
            for id_, weight in zip(detector_ids, coefficients[1:])
        ],
        "detector_id bigint, weight double, intercept double",
    )
    coverage = summarize(
        labeled.selectExpr("explode(scorers) AS detector_id"),
        ["detector_id"],
        n="count(*)",
    )
    report = weights.join(coverage, "detector_id", "left").selectExpr(
        "detector_id", "coalesce(n, 0) AS n_scored", "weight", "intercept"
    )
    return report, features.selectExpr(
        "traj_id", f"{_probability(coefficients)} AS human_score"
    )
