"""Features, hyperparameters and decision thresholds for the two model presets."""

from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import SparkSession

from cursorsift.functions.metrics import RECALL_THRESHOLD
from cursorsift.operators.features import FEATURES_42, FEATURES_61
from cursorsift.sources.storage import Folder


@dataclass(frozen=True)
class Preset:
    """Full training configuration for a detector. Override fields with ``dataclasses.replace``."""

    name: str
    learner: Literal["boosting", "forest"]
    features: tuple[str, ...]
    threshold: float
    trees: int
    max_depth: int
    features_per_split: int
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    row_share: float = 1.0
    learning_rate: float | None = None
    seed: int = 42

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the preset as JSON in ``folder``."""
        Folder(spark, folder).write_json("preset.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preset":
        """Load the preset saved in ``folder``."""
        settings = Folder(spark, folder).read_json("preset.json")
        return cls(**{**settings, "features": tuple(settings["features"])})


# Stochastic gradient boosting with deviance loss. The score is the probability of "human".
BOOSTED = Preset(
    name="gbdt",
    learner="boosting",
    features=FEATURES_61,
    threshold=0.5,
    trees=50,
    row_share=0.7,
    learning_rate=0.01,
    max_depth=9,
    min_split_rows=50,
    features_per_split=15,
    min_leaf_rows=4,
)

# Random forest regression on the 0/1 label. The score is the mean prediction across trees.
FOREST = Preset(
    name="forest",
    learner="forest",
    features=FEATURES_42,
    threshold=RECALL_THRESHOLD,
    trees=100,
    features_per_split=30,
    max_depth=12,
)

PRESETS = {preset.name: preset for preset in (BOOSTED, FOREST)}
