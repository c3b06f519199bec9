"""Queries that profile the data and compare human and machine attempts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cursorsift.jobs import profiling, reports
from cursorsift.models import profiles
from cursorsift.operators import exploration, feature_statistics
from cursorsift.operators.features import FEATURES_61, extract_features
from cursorsift.plans.inputs import delivered_files
from cursorsift.schema import TRAINING_SET
from cursorsift.sources.storage import scratch_folder
from cursorsift.sources.tables import read_attempts, read_table


def _load_features(
    spark: SparkSession, sf_dir: str, names: Sequence[str] = FEATURES_61
) -> DataFrame:
    return extract_features(
        read_attempts(spark, sf_dir), names, ["traj_id", "dataset", "label"]
    )


def explore_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize every feature family in the training files, with one row per label."""
    files = delivered_files(spark, sf_dir, TRAINING_SET)
    return reports.explore_training_set(spark, files, scratch_folder(spark, "report"))


def dataset_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size, class balance and data quality issues of each dataset."""
    return exploration.dataset_profile(read_table(spark, sf_dir, "attempts"))


def point_density_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count points per screen grid cell for each class."""
    return exploration.point_density_grid(read_attempts(spark, sf_dir))


def speed_profile_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each class's typical speed profile over the course of an attempt."""
    return exploration.speed_profile_by_class(read_attempts(spark, sf_dir))


def approx_speed_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of step speed per dataset and class."""
    return exploration.approx_speed_quantiles(read_attempts(spark, sf_dir))


def target_landing_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each attempt's endpoint against human attempts on the same target."""
    return exploration.target_landing_rank(read_table(spark, sf_dir, "attempts"))


def plot_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 complete paths per dataset and class."""
    return exploration.plot_sample(read_table(spark, sf_dir, "attempts"))


def class_feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each feature's mean, standard deviation and range for humans and for machines."""
    return feature_statistics.class_feature_summary(_load_features(spark, sf_dir))


def feature_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class histograms of selected features from every family."""
    names = list(feature_statistics.HISTOGRAM_WIDTHS)
    return feature_statistics.feature_histogram(_load_features(spark, sf_dir, names))


def feature_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well each individual feature separates humans from machines."""
    return feature_statistics.feature_separation(_load_features(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training set and each test set."""
    return feature_statistics.feature_drift(
        _load_features(spark, sf_dir), baseline=TRAINING_SET
    )


def feature_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return profiles.feature_correlation(_load_features(spark, sf_dir))


def feature_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each attempt's features onto two principal components and write the loadings."""
    return profiling.project_features(
        spark, sf_dir, scratch_folder(spark, "projection")
    )


def novelty_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each attempt's novelty relative to labelled humans and write the human profile."""
    return profiling.score_novelty(spark, sf_dir, scratch_folder(spark, "novelty"))


def cluster_machine_styles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster labelled machines by movement style and write each cluster's size and centroid."""
    return profiling.cluster_styles(spark, sf_dir, scratch_folder(spark, "styles"))
