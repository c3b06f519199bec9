"""Out-of-fold scoring and validation metrics."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cursorsift.functions.attempts import FOLDS, IS_LABELED
from cursorsift.models.detector import train
from cursorsift.models.presets import Preset
from cursorsift.operators.columns import summarize
from cursorsift.operators.evaluation import assign_folds
from cursorsift.operators.features import extract_features
from cursorsift.sources.storage import materialize

# The fold excluded from training when a single train/holdout split is used.
HOLDOUT_FOLD = 0
FITTING_FOLDS = tuple(fold for fold in range(FOLDS) if fold != HOLDOUT_FOLD)

# Tree training runs many short sequential jobs, so concurrent fits improve cluster utilization.
CONCURRENT_FITS = 6

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run tasks in threads that inherit the caller's job group, and return the results in order."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def required_features(presets: Iterable[Preset]) -> list[str]:
    """Return the distinct feature names used by the presets."""
    return list(dict.fromkeys(name for preset in presets for name in preset.features))


def build_training_table(attempts: DataFrame, *presets: Preset) -> DataFrame:
    """Materialize the id, label, features and fold of labelled attempts for reuse across fits."""
    features = extract_features(
        attempts.where(IS_LABELED), required_features(presets), batched=True
    )
    return materialize(assign_folds(features))


def holdout_split(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``build_training_table`` into training and holdout sets."""
    return table.where(f"fold != {HOLDOUT_FOLD}"), table.where(f"fold = {HOLDOUT_FOLD}")


def out_of_fold_scores(
    table: DataFrame, presets: Sequence[Preset], folds: Sequence[int] = range(FOLDS)
) -> DataFrame:
    """Score each fold with a model trained on the other folds, once per preset.

    Returns (preset, traj_id, label, fold, human_score).
    """

    def score_fold(preset: Preset, fold: int) -> DataFrame:
        detector = train(
            table.where(f"fold != {fold}"), preset, require_both_labels=False
        )
        scored = detector.add_score(table.where(f"fold = {fold}"))
        preset_col = lit(preset.name).alias("preset")
        return materialize(
            scored.select(preset_col, "traj_id", "label", "fold", "human_score")
        )

    tasks = [partial(score_fold, preset, fold) for preset in presets for fold in folds]
    return reduce(DataFrame.unionByName, run_concurrently(table.sparkSession, tasks))


def score_column(preset: Preset) -> str:
    """Return the name of a preset's score column in a table with several presets."""
    return f"{preset.name}_score"


def pivot_scores_by_preset(
    oof_scores: DataFrame, presets: Sequence[Preset]
) -> DataFrame:
    """Pivot ``out_of_fold_scores`` to one row per attempt and one score column per preset."""
    aggregates = {
        score_column(p): f"max(if(preset = '{p.name}', human_score, NULL))"
        for p in presets
    }
    return summarize(oof_scores, ["traj_id", "label", "fold"], **aggregates)


def roc_auc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC of ``human_score`` against ``label``, or None if a class is absent."""
    scores_and_labels = scored.select("human_score", "label")
    if not scores_and_labels.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="human_score", numBins=0
    ).evaluate(scores_and_labels)
