"""Train a tree ensemble on labelled features and use it to score attempts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cursorsift.functions.attempts import IS_LABELED
from cursorsift.functions.metrics import predict_label
from cursorsift.models.boosting import BoostedTrees, fit_boosted_trees
from cursorsift.models.presets import Preset
from cursorsift.models.routing import FlatTree, parse_trees
from cursorsift.operators.columns import derive
from cursorsift.operators.features import (
    extract_features,
    feature_columns,
    zero_filled_array,
)
from cursorsift.sources.storage import cached, move_aside_existing

MAX_ROWS_PER_TASK = 500_000

# Large training jobs add tasks in multiples of 12, which divide evenly across most core counts.
TASKS_PER_STEP = 12
ROWS_PER_STEP = 600_000

# Boosted trees are fitted one at a time, so smaller partitions do not justify the task overhead.
MIN_ROWS_PER_BOOSTING_TASK = 5000

_VALUES = "_values"
_VECTOR = "_vector"
_PREDICTION = "_prediction"


def _with_values(features: DataFrame, names: Sequence[str]) -> DataFrame:
    missing = [name for name in names if name not in features.columns]
    if missing:
        raise ValueError(
            f"the model needs features that are missing: {', '.join(missing)}"
        )
    # explode() builds the array once per row and stops it being inlined into downstream lambdas.
    return derive(features, **{_VALUES: f"explode(array({zero_filled_array(names)}))"})


def _with_vector(features: DataFrame, names: Sequence[str]) -> DataFrame:
    return (
        _with_values(features, names)
        .withColumn(_VECTOR, array_to_vector(_VALUES))
        .drop(_VALUES)
    )


def reject_unexpected_features(features: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` if the DataFrame has feature columns not listed in ``names``."""
    unexpected = [name for name in feature_columns(features) if name not in names]
    if unexpected:
        raise ValueError(
            f"the model was not fitted on these features: {', '.join(unexpected)}"
        )


@dataclass(frozen=True)
class Detector:
    """A fitted ensemble with its feature order, hyperparameters and decision threshold."""

    preset: Preset
    model: BoostedTrees | RandomForestRegressionModel

    def with_threshold(self, threshold: float) -> "Detector":
        """Return a detector with the same model that flags scores below ``threshold``."""
        return Detector(replace(self.preset, threshold=threshold), self.model)

    def add_score(
        self, features: DataFrame, output_col: str = "human_score"
    ) -> DataFrame:
        """Add a score column. Features are matched by name, and extra columns are allowed."""
        if isinstance(self.model, BoostedTrees):
            values_df = _with_values(features, self.preset.features)
            return values_df.withColumn(
                output_col, self.model.probability(_VALUES)
            ).drop(_VALUES)
        scored_df = self.model.transform(_with_vector(features, self.preset.features))
        return scored_df.withColumn(output_col, col(_PREDICTION)).drop(
            _VECTOR, _PREDICTION
        )

    def add_leaves(self, features: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the row's leaf index in each tree of a forest."""
        vectors_df = _with_vector(features, self.preset.features)
        routed_df = self.model.copy().setLeafCol(output_col).transform(vectors_df)
        leaf_ids = vector_to_array(col(output_col)).cast("array<int>")
        return routed_df.withColumn(output_col, leaf_ids).drop(_VECTOR, _PREDICTION)

    def flat_trees(self) -> list[FlatTree]:
        """Return the flattened trees. Forests average leaves; boosting sums them to log-odds."""
        if isinstance(self.model, BoostedTrees):
            return list(map(FlatTree.of, self.model.trees))
        return list(
            map(FlatTree.of, parse_trees(self.model.toDebugString, self.preset.trees))
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with ``human_score``; raise unless they match the model's."""
        reject_unexpected_features(features, self.preset.features)
        return self.add_score(features).drop(*self.preset.features)

    def classify(
        self,
        attempts_df: DataFrame,
        keep_cols: Sequence[str] = ("traj_id",),
        batched: bool = False,
    ) -> DataFrame:
        """Return ``keep_cols``, ``human_score`` and ``predicted_label`` without a shuffle."""
        scored_df = self.score(
            extract_features(attempts_df, self.preset.features, keep_cols, batched)
        )
        return derive(scored_df, predicted_label=predict_label(self.preset.threshold))

    def importances(self) -> dict[str, float]:
        """Return normalized impurity-based importances in descending order, with ties by name."""
        if isinstance(self.model, BoostedTrees):
            importances = self.model.importances()
        else:
            importances = self.model.featureImportances.toArray().tolist()
        pairs = zip(self.preset.features, importances)
        return dict(sorted(pairs, key=lambda entry: (-entry[1], entry[0])))

    def loss_curve(self, features: DataFrame) -> list[float]:
        """Return a boosted model's mean log loss on labelled features after each iteration."""
        return self.model.loss_curve(
            _with_values(features, self.preset.features), _VALUES
        )

    def first_trees(self, n_trees: int) -> "Detector":
        """Return the boosted model truncated to ``n_trees``, as if training had stopped there."""
        model = replace(self.model, trees=self.model.trees[:n_trees])
        return Detector(replace(self.preset, trees=n_trees), model)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector to ``folder``, replacing any existing one."""
        ensemble_path = move_aside_existing(spark, f"{folder}/ensemble")
        if isinstance(self.model, BoostedTrees):
            self.model.save(spark, ensemble_path)
        else:
            self.model.save(ensemble_path)
        self.preset.save(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Detector":
        """Load the detector saved in ``folder``."""
        preset = Preset.load(spark, folder)
        if preset.learner == "boosting":
            model = BoostedTrees.load(spark, f"{folder}/ensemble")
            n_features = model.n_features
        else:
            model = RandomForestRegressionModel.load(f"{folder}/ensemble")
            n_features = model.numFeatures
        if n_features != len(preset.features):
            raise ValueError(
                f"the trees and the feature list in {folder} do not belong together"
            )
        return cls(preset, model)


def _build_tree_learner(preset: Preset, n_tasks: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=_VECTOR,
        predictionCol=_PREDICTION,
        numTrees=preset.trees,
        maxDepth=preset.max_depth,
        minInstancesPerNode=preset.min_leaf_rows,
        featureSubsetStrategy=str(preset.features_per_split),
        subsamplingRate=preset.row_share,
        seed=preset.seed,
        # More histogram memory means fewer passes, which only pays off on large inputs.
        maxMemoryInMB=min(16 * n_tasks, 256),
    )


def _num_training_tasks(n_rows: int) -> int:
    """Choose the number of training tasks for ``n_rows`` rows.

    Each task builds and shuffles a histogram for every node, regardless of its partition size.
    More tasks reduce the work per task but increase total shuffle volume. While cores are idle, the
    optimum scales with sqrt(n_rows); beyond that, extra tasks only pay off on much larger inputs.
    """
    target_tasks = min(
        math.sqrt(n_rows) / 24, TASKS_PER_STEP * math.ceil(n_rows / ROWS_PER_STEP)
    )
    return math.ceil(max(2, target_tasks, n_rows / MAX_ROWS_PER_TASK))


def train(
    features: DataFrame, preset: Preset, require_both_labels: bool = True
) -> Detector:
    """Fit ``preset`` on the labelled rows of a DataFrame of ``traj_id``, ``label`` and features.

    MLlib's sampling depends on partitioning and row order. Rows are partitioned and sorted by ID,
    with a partition count based only on row count, so training is deterministic across clusters
    and retries.
    """
    labeled_df = _with_values(features.where(IS_LABELED), preset.features)
    with cached(
        labeled_df.selectExpr("traj_id", "label", f"{_VALUES} AS values")
    ) as train_df:
        n_rows, has_both_labels = train_df.selectExpr(
            "count(*)", "min(label) < max(label)"
        ).first()
        if not n_rows or (require_both_labels and not has_both_labels):
            raise ValueError("training needs attempts of both labels")
        n_tasks = _num_training_tasks(n_rows)
        if preset.learner == "boosting":
            n_tasks = min(n_tasks, math.ceil(n_rows / MIN_ROWS_PER_BOOSTING_TASK))
        partitioned_df = train_df.repartition(n_tasks, "traj_id").sortWithinPartitions(
            *train_df.columns
        )
        learner = _build_tree_learner(preset, n_tasks)
        if preset.learner == "boosting":
            return Detector(preset, fit_boosted_trees(partitioned_df, preset, learner))
        vectors_df = partitioned_df.withColumn(_VECTOR, array_to_vector("values"))
        # Cache node IDs to avoid sending the trees to executors and retraversing them on each pass.
        return Detector(preset, learner.setCacheNodeIds(True).fit(vectors_df))


def detect_machines(
    labeled_df: DataFrame, unlabeled_df: DataFrame, preset: Preset
) -> DataFrame:
    """Train a detector on ``labeled_df`` and classify each attempt in ``unlabeled_df``."""
    return train(extract_features(labeled_df, preset.features), preset).classify(
        unlabeled_df
    )
