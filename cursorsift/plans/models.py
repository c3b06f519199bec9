"""Queries that fit, inspect, compare and explain models on the labelled text records."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.jobs import training
from cursorsift.models.presets import BOOSTED, FOREST
from cursorsift.plans.inputs import LARGE_TEST_SET
from cursorsift.sources.storage import scratch_folder


def gbdt_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the boosted classifier; return the nodes of its saved trees."""
    return training.train_model(spark, sf_dir, scratch_folder(spark, "gbdt"), BOOSTED)


def forest_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the regression forest; return the nodes of its saved trees."""
    return training.train_model(spark, sf_dir, scratch_folder(spark, "forest"), FOREST)


def gbdt_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each record's human probability with a saved boosted model fitted without fold 0."""
    return training.validate_model(
        spark, sf_dir, scratch_folder(spark, "gbdt"), BOOSTED
    )


def forest_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each record with a saved forest fitted without fold 0."""
    return training.validate_model(
        spark, sf_dir, scratch_folder(spark, "forest"), FOREST
    )


def compare_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the boosted model and the forest by their five-fold cross-validated score."""
    return training.compare_models(spark, sf_dir, scratch_folder(spark, "comparison"))


def stack_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stack both models and return predictions for held-out fold 0 and every test record."""
    return training.stack_models(spark, sf_dir, scratch_folder(spark, "stack"))


def rank_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 61 features by importance in the boosted model and mark the top 42."""
    return training.rank_features(spark, sf_dir, scratch_folder(spark, "ranking"))


def family_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature family's contribution to the forest's held-out accuracy."""
    return training.weigh_families(
        spark, sf_dir, scratch_folder(spark, "families"), FOREST
    )


def partial_dependence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the forest's mean score and flag rate with each feature fixed at five percentiles."""
    return training.partial_dependence(
        spark, sf_dir, scratch_folder(spark, "dependence"), FOREST
    )


def eliminate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce 61 features to 42 by refitting the forest; report each round's held-out cost."""
    return training.eliminate_features(
        spark, sf_dir, scratch_folder(spark, "elimination")
    )


def tune_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate loss across learning rates, depths and tree counts, and save the best model."""
    return training.tune_boosting(spark, sf_dir, scratch_folder(spark, "tuning"))


def explain_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each forest score on the large test set into feature family contributions."""
    output_dir = scratch_folder(spark, "explanations")
    return training.explain_verdicts(spark, sf_dir, output_dir, LARGE_TEST_SET)
