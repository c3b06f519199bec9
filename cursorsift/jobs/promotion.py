"""Retrain on reviewed labels and promote the new model only if it outperforms the serving model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cursorsift.functions.metrics import f_score, predict_label
from cursorsift.jobs.label_merge import with_reviewed_labels
from cursorsift.models.detector import Detector, train
from cursorsift.models.presets import FOREST, Preset
from cursorsift.models.registry import ModelRegistry
from cursorsift.models.validation import (
    required_features,
    holdout_split,
    run_concurrently,
)
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.evaluation import CLASS_COUNTS, FLAGGED_COUNTS, assign_folds
from cursorsift.operators.features import extract_features
from cursorsift.sources.storage import Folder, materialize
from cursorsift.sources.tables import read_attempts, read_table, write_table
from cursorsift.sources.verdicts import export_predictions


def _record_holdout(
    scores: DataFrame, score_col: str, detector: Detector, folder: str
) -> float:
    """Write a model version's holdout scores and metrics to its folder and return the F-score."""
    _, holdout_df = holdout_split(scores)
    holdout_scores = holdout_df.selectExpr(
        "traj_id", "label", f"{score_col} AS human_score"
    )
    with_threshold = derive(
        write_table(holdout_scores, f"{folder}/holdout_scores"),
        threshold=f"{detector.preset.threshold!r}D",
    )
    counts = summarize(with_threshold, [], **CLASS_COUNTS, **FLAGGED_COUNTS)
    metrics = derive(counts, score=f_score(fn="machines - tp")).first()
    Folder(scores.sparkSession, folder).write_json("holdout.json", metrics.asDict())
    return metrics.score


def retrain_and_promote(
    spark: SparkSession, input_folder: str, output_folder: str, preset: Preset = FOREST
) -> DataFrame:
    """Retrain on reviewed labels and promote the new model if its F-score on fold 0 is higher.

    All versions are kept in ``models``. The first run trains a baseline on the original labels.
    Writes the serving model's ``verdicts`` and ``flagged`` ids, and the ``disagreements`` between
    the two models. Returns both models' scores for every attempt, with the promotion decision.
    """
    registry = ModelRegistry(spark, f"{output_folder}/models")
    old_model = registry.serving() if registry.serving_version else None
    feature_names = required_features(
        [preset, old_model.preset] if old_model else [preset]
    )
    attempts = read_attempts(spark, input_folder)
    features = assign_folds(extract_features(attempts, feature_names, batched=True))
    reviews = read_table(spark, input_folder, "label_reviews")
    reviewed_df = materialize(with_reviewed_labels(features, reviews))

    train_df, _ = holdout_split(reviewed_df)
    baseline_df = train_df.withColumn("label", train_df.old_label)
    old_model, new_model = run_concurrently(
        spark,
        [
            lambda: old_model or train(baseline_df, preset),
            partial(train, train_df, preset),
        ],
    )
    if not registry.serving_version:
        registry.promote(registry.add(old_model))
    old_version = registry.serving_version
    new_version = registry.add(new_model)

    with_scores = new_model.add_score(
        old_model.add_score(reviewed_df, "old_score"), "new_score"
    )
    scores = materialize(
        with_scores.select("traj_id", "fold", "label", "old_score", "new_score")
    )
    old_f_score = _record_holdout(
        scores, "old_score", old_model, registry.folder_of(old_version)
    )
    new_f_score = _record_holdout(
        scores, "new_score", new_model, registry.folder_of(new_version)
    )
    promoted = new_f_score > old_f_score
    if promoted:
        registry.promote(new_version)

    serving_model = registry.serving()
    serving_scores = serving_model.add_score(reviewed_df).select(
        "traj_id", "human_score"
    )
    predictions = derive(
        serving_scores, predicted_label=predict_label(serving_model.preset.threshold)
    )
    export_predictions(predictions, output_folder)
    comparison = derive(
        scores,
        old_verdict=predict_label(old_model.preset.threshold, "old_score"),
        new_verdict=predict_label(new_model.preset.threshold, "new_score"),
    )
    write_table(
        comparison.where("old_verdict != new_verdict"), f"{output_folder}/disagreements"
    )
    return comparison.selectExpr(
        *scores.columns,
        f"{old_f_score!r}D AS old_f",
        f"{new_f_score!r}D AS new_f",
        f"{promoted} AS promoted",
        f"{'new_verdict' if promoted else 'old_verdict'} AS predicted_label",
    )
