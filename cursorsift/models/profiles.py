"""Feature profiling: pairwise correlations, PCA projection and novelty scores.

Spark aggregates the attempts into a small matrix, NumPy factorizes it, and Spark applies the
result. Null features are filled with 0, matching the model inputs.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from cursorsift.functions.arrays import NOISE_TOLERANCE, dot, array_literal
from cursorsift.operators.features import feature_columns, zero_filled_array
from cursorsift.schema import HUMAN
from cursorsift.sources.storage import materialize
from cursorsift.sources.tables import small_table

# Added to the diagonal of the human correlation matrix, which near-duplicate features make singular.
NOVELTY_RIDGE = 0.01


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and population standard deviations of the array column ``values``.

    Constant features have a standard deviation of exactly 0.
    """

    names: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "Scaling":
        """Compute the scaling statistics in a single pass."""
        if df.isEmpty():
            return cls(names, np.zeros(len(names)), np.zeros(len(names)))
        metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
        n_rows, *vectors = df.select(
            metrics.summary(array_to_vector(col("values")))
        ).first()[0]
        means, variances, mins, maxs = (vector.toArray() for vector in vectors)
        stddevs = np.sqrt(variances * (n_rows - 1) / n_rows)
        return cls(names, means, np.where(mins < maxs, stddevs, 0.0))

    @property
    def varying(self) -> np.ndarray:
        """Boolean mask of the non-constant features."""
        return self.deviations > 0

    def standardized(self) -> str:
        """Build a SQL expression that standardizes ``values``, mapping constant features to 0."""
        factors = np.divide(
            1, self.deviations, out=np.zeros(len(self.names)), where=self.varying
        )
        scaled_expr = (
            f"(e - {array_literal(self.means)}[i]) * {array_literal(factors)}[i]"
        )
        return f"transform(values, (e, i) -> {scaled_expr})"

    def correlations(self, df: DataFrame) -> np.ndarray:
        """Return the Pearson correlation matrix, zeroing rows and columns of constant features."""
        if not self.varying.any():
            return np.zeros((len(self.names), len(self.names)))
        vectors_df = df.select(array_to_vector(expr(self.standardized())).alias("z"))
        matrix = Correlation.corr(vectors_df, "z").first()[0].toArray()
        return np.where(np.outer(self.varying, self.varying), matrix.clip(-1, 1), 0.0)

    def table(self, spark: SparkSession, **extra_cols: np.ndarray) -> DataFrame:
        """Return one row per feature with its mean, standard deviation and any ``extra_cols``."""
        columns = {"mean": self.means, "std": self.deviations, **extra_cols}
        data = {name: column.tolist() for name, column in columns.items()}
        return spark.createDataFrame(pa.table({"feature": list(self.names), **data}))


def _pack_features(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Pack the features into the array column ``values``, materialized for reuse across passes."""
    names = feature_columns(features)
    other_cols = [name for name in features.columns if name not in names]
    return (
        materialize(
            features.selectExpr(*other_cols, f"{zero_filled_array(names)} AS values")
        ),
        names,
    )


def feature_correlation(features: DataFrame) -> DataFrame:
    """Return the Pearson correlation of each feature pair, or null if either is constant."""
    packed_df, names = _pack_features(features)
    scaling = Scaling.fit(packed_df, names)
    matrix = scaling.correlations(packed_df)
    matrix[np.abs(matrix) < NOISE_TOLERANCE] = 0.0
    varying = scaling.varying
    pairs = [
        (a, b, float(matrix[i, j]) if varying[i] and varying[j] else None)
        for (a, i), (b, j) in itertools.combinations(
            sorted(zip(names, itertools.count())), 2
        )
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return small_table(features.sparkSession, pairs, schema)


def feature_projection(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's PCA projection (``pc1``, ``pc2``) and the component loadings.

    Each component's sign is chosen so that its largest-magnitude weight is positive.
    """
    packed_df, names = _pack_features(features)
    scaling = Scaling.fit(packed_df, names)
    _, eigenvectors = np.linalg.eigh(scaling.correlations(packed_df))
    components = {
        f"pc{rank}": weights * np.sign(weights[np.abs(weights).argmax()])
        for rank, weights in ((1, eigenvectors[:, -1]), (2, eigenvectors[:, -2]))
    }
    scaled_df = packed_df.withColumn("values", expr(scaling.standardized()))
    projections = {
        name: expr(dot("values", array_literal(w))) for name, w in components.items()
    }
    loadings_df = scaling.table(features.sparkSession, **components)
    return scaled_df.withColumns(projections).drop("values"), loadings_df


def novelty_scores(
    features: DataFrame, ridge: float = NOVELTY_RIDGE
) -> tuple[DataFrame, DataFrame]:
    """Return each row's Mahalanobis distance (``novelty``) from labelled humans, and their profile.

    Features that are constant across human rows are excluded. If all are, the distance is null.
    """
    packed_df, names = _pack_features(features)
    humans_df = packed_df.where(f"label = {HUMAN}")
    scaling = Scaling.fit(humans_df, names)
    correlations = scaling.correlations(humans_df)

    mask, means = scaling.varying, scaling.means
    factor = np.linalg.cholesky(
        correlations[np.ix_(mask, mask)] + ridge * np.eye(mask.sum())
    )
    whitening = np.linalg.inv(factor) / scaling.deviations[mask]

    @arrow_udf("double")
    def mahalanobis_distance(values: pa.Array) -> pa.Array:
        centred = values.flatten().to_numpy().reshape(len(values), len(means)) - means
        return pa.array(np.linalg.norm(centred[:, mask] @ whitening.T, axis=1))

    novelty = mahalanobis_distance("values") if mask.any() else lit(None).cast("double")
    profile_df = scaling.table(features.sparkSession, correlations=correlations)
    return packed_df.withColumn("novelty", novelty).drop("values"), profile_df
