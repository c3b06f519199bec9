"""Jobs that profile stored attempts using PCA, novelty scoring and clustering.

Each job returns the first table named in its docstring.
"""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.models import profiles, styles
from cursorsift.operators.features import FEATURES_42, extract_features
from cursorsift.sources.tables import read_attempts, write_table


def _load_features(spark: SparkSession, input_folder: str) -> DataFrame:
    attempts = read_attempts(spark, input_folder)
    return extract_features(attempts, FEATURES_42, ["traj_id", "dataset", "label"])


def project_features(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write each attempt's two-component PCA projection (``places``) and the ``loadings``."""
    projections, loadings = profiles.feature_projection(
        _load_features(spark, input_folder)
    )
    write_table(loadings, f"{output_folder}/loadings")
    return write_table(projections, f"{output_folder}/places")


def score_novelty(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Write each attempt's ``novelty`` score against labelled humans, and the ``human_profile``."""
    scores, profile = profiles.novelty_scores(_load_features(spark, input_folder))
    write_table(profile, f"{output_folder}/human_profile")
    return write_table(scores.drop("label"), f"{output_folder}/novelty")


def cluster_styles(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Cluster labelled machines; write ``members`` (assignments) and ``styles`` (sizes, means)."""
    assignments, clusters = styles.cluster_machine_styles(
        read_attempts(spark, input_folder)
    )
    write_table(clusters, f"{output_folder}/styles")
    return write_table(assignments, f"{output_folder}/members")
