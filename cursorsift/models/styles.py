"""Cluster machine attempts by movement style, such as slow, steady motion or jumps and pauses."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from cursorsift.functions.arrays import total
from cursorsift.models.profiles import Scaling
from cursorsift.models.validation import run_concurrently
from cursorsift.operators.columns import summarize
from cursorsift.operators.features import extract_features
from cursorsift.schema import MACHINE
from cursorsift.sources.storage import materialize

NUM_STYLES = 6

# K-means converges to a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3

# Ratios are used as is; magnitudes are long-tailed, so they are log-transformed.
_RATIO_FEATURES = ("back_ratio", "still_ratio", "straightness", "horizontal_ratio")
_LOG_SCALED_FEATURES = ("n_points", "dt_std", "v_std", "y_std")
CLUSTERING_FEATURES = (
    *_RATIO_FEATURES,
    *(f"log_{name}" for name in _LOG_SCALED_FEATURES),
)


def _assign_clusters(scaled_df: DataFrame, n_clusters: int, n_init: int) -> DataFrame:
    vectors_df = scaled_df.withColumn("features", array_to_vector(col("z")))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
        ).fit(vectors_df)

    models = run_concurrently(
        scaled_df.sparkSession, [partial(fit, seed) for seed in range(n_init)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")


def cluster_machine_styles(
    attempts_df: DataFrame,
    n_clusters: int = NUM_STYLES,
    n_init: int = NUM_INITIALIZATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the standardized features of machine-labelled attempts.

    Returns each attempt's cluster and distance to its centroid, and each cluster's size and
    feature means before standardization.
    """
    machines_df = attempts_df.where(f"label = {MACHINE}")
    features = extract_features(
        machines_df, (*_RATIO_FEATURES, *_LOG_SCALED_FEATURES), ["traj_id"]
    )
    exprs = [f"coalesce({name}, 0D)" for name in _RATIO_FEATURES]
    exprs += [f"log1p(coalesce({name}, 0))" for name in _LOG_SCALED_FEATURES]
    packed_df = materialize(
        features.selectExpr("traj_id", f"array({', '.join(exprs)}) AS values")
    )

    scaling = Scaling.fit(packed_df, CLUSTERING_FEATURES)
    scaled_df = packed_df.withColumn("z", expr(scaling.standardized()))
    if scaling.varying.any():
        assigned_df = _assign_clusters(scaled_df, n_clusters, n_init)
    else:
        assigned_df = scaled_df.withColumn("cluster_id", lit(0))

    clusters_df = materialize(
        summarize(
            assigned_df,
            ["cluster_id"],
            attempts="count(*)",
            centre=f"array({', '.join(f'avg(z[{i}])' for i in range(len(CLUSTERING_FEATURES)))})",
            **{name: f"avg(values[{i}])" for i, name in enumerate(CLUSTERING_FEATURES)},
        )
    )
    # One row per cluster, so the broadcast size is bounded.
    centroids_df = broadcast(clusters_df.select("cluster_id", "centre"))
    distance_expr = (
        f"sqrt({total('zip_with(z, centre, (p, q) -> p - q)', 'e * e')}) AS distance"
    )
    members_df = assigned_df.join(centroids_df, "cluster_id").selectExpr(
        "traj_id", "cluster_id", distance_expr
    )
    return members_df, clusters_df
