"""Queries that return one row of features per stored attempt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cursorsift.operators import features
from cursorsift.operators.features import FAMILIES, FEATURES_42, FEATURES_61
from cursorsift.sources.tables import read_attempts


def _load_features(spark: SparkSession, sf_dir: str, names: Sequence[str]) -> DataFrame:
    return features.extract_features(read_attempts(spark, sf_dir), names)


def backtrack_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the backtracking indicator, frequency and distance for each path."""
    return _load_features(spark, sf_dir, FAMILIES["backtrack"])


def position_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the endpoints, extent, spread and length of each path."""
    return _load_features(spark, sf_dir, FAMILIES["position"])


def target_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each path's endpoint and approach features relative to its target."""
    return _load_features(spark, sf_dir, FAMILIES["target"])


def timing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute duration and sampling interval statistics for each path."""
    return _load_features(spark, sf_dir, FAMILIES["timing"])


def speed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute speed and velocity statistics for each path."""
    return _load_features(spark, sf_dir, FAMILIES["speed"])


def acceleration_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute acceleration statistics for each path."""
    return _load_features(spark, sf_dir, FAMILIES["acceleration"])


def angle_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute heading and turning angle statistics for each path."""
    return _load_features(spark, sf_dir, FAMILIES["angle"])


def feature_set_61(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the boosted model's input features, covering all seven families."""
    return _load_features(spark, sf_dir, FEATURES_61)


def feature_set_42(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the forest's input features, excluding absolute position and target features."""
    return _load_features(spark, sf_dir, FEATURES_42)


def assemble_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble both feature sets into fixed-order arrays without nulls."""
    return features.assemble_vector(feature_set_61(spark, sf_dir))
