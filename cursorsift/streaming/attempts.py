"""Maintain one row per live attempt, handling late, duplicate and out-of-order points."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from cursorsift.models.detector import Detector
from cursorsift.operators.columns import derive
from cursorsift.operators.features import extract_features
from cursorsift.operators.pointer_log import (
    IS_COMPLETE,
    LOG_TYPE,
    LOGGED_PATH,
    collect_points,
)
from cursorsift.sources.keyed_table import KeyedTable
from cursorsift.streaming.live_table import LiveTable


class _LiveAttempts(LiveTable):
    """Base class that stores each attempt's logged points and derived columns in one row.

    Each batch reads only the affected attempts, merges in the new points and recomputes their rows.
    State is therefore stored in Parquet, and points and results are committed together.
    """

    def __init__(self, spark: SparkSession, folder: str, result_schema: str):
        super().__init__(spark, folder)
        schema = f"traj_id bigint, {result_schema}, log {LOG_TYPE}"
        self._table = KeyedTable(spark, f"{folder}/attempts", schema, ["traj_id"])

    @abstractmethod
    def describe(self, attempts: DataFrame, keep: list[str]) -> DataFrame:
        """Compute result columns from each attempt's ``points``, retaining the ``keep`` columns."""

    def changes(self, log: DataFrame) -> DataFrame:
        return log.where(IS_COMPLETE).select(
            "traj_id", "seq", "received_at", "x", "y", "t"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def merge_points(existing: DataFrame) -> DataFrame:
            logs = collect_points(
                existing.selectExpr("traj_id", "inline(log)").unionByName(batch)
            )
            return self.describe(derive(logs, points=LOGGED_PATH), logs.columns)

        self._table.revise(batch.select("traj_id").distinct(), merge_points)

    def read(self) -> DataFrame:
        return self._table.read().drop("log")


class LiveFeatures(_LiveAttempts):
    """Point count, duration, path length, backward steps and maximum speed per live attempt."""

    _TYPES = {
        "n_points": "bigint",
        "duration": "bigint",
        "path_len": "double",
        "back_steps": "bigint",
        "v_max": "double",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ", ".join(map(" ".join, self._TYPES.items())))

    def describe(self, attempts: DataFrame, keep: list[str]) -> DataFrame:
        return extract_features(attempts, list(self._TYPES), keep)


class LiveVerdicts(_LiveAttempts):
    """A saved detector's prediction for each live attempt, based on the points received so far."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(
            spark, folder, "n_points bigint, human_score double, predicted_label int"
        )
        self._detector = Detector.load(spark, model_folder)

    def describe(self, attempts: DataFrame, keep: list[str]) -> DataFrame:
        return derive(
            self._detector.classify(attempts, keep, batched=True), n_points="size(log)"
        )
