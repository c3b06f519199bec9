"""Monitor detector flag rates and evaluate predictions against label reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from cursorsift.functions.metrics import HAS_USABLE_SCORE, f_score, predict_label
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.evaluation import with_thresholds
from cursorsift.schema import HUMAN, MACHINE
from cursorsift.sources.keyed_table import KeyedTable
from cursorsift.sources.storage import cached
from cursorsift.streaming.live_table import LiveTable, StreamDeduplicator

WINDOW = "1 hour"
SLIDE = "15 minutes"

_SCORE_SCHEMA = (
    "scored_at timestamp_ntz, detector_id bigint, traj_id bigint, human_score double"
)
_WINDOW_KEY = ["window_start", "detector_id"]
_FLAG_RATE_SCHEMA = (
    "detector_id bigint, window_start timestamp_ntz, scored bigint, flagged bigint, "
    "flag_rate double"
)
_LABEL_EVENT_SCHEMA = "traj_id bigint, detector_id bigint, stated_at timestamp_ntz, priority bigint, label int"
_METRICS_SCHEMA = (
    "detector_id bigint, tp bigint, fp bigint, fn bigint, tn bigint, score double"
)

# The (predicted, actual) labels for each confusion matrix cell.
_CONFUSION_CELLS = {
    "tp": (MACHINE, MACHINE),
    "fp": (MACHINE, HUMAN),
    "fn": (HUMAN, MACHINE),
    "tn": (HUMAN, HUMAN),
}


def _usable_scores_with_thresholds(
    scores: DataFrame, detectors: DataFrame
) -> DataFrame:
    return with_thresholds(scores.where(HAS_USABLE_SCORE), detectors)


class LiveFlagRates(LiveTable):
    """Deduplicated score count and flag rate per detector and sliding window."""

    def __init__(self, spark: SparkSession, folder: str, detectors: DataFrame):
        super().__init__(spark, folder)
        self._detectors = detectors
        self._seen = StreamDeduplicator(spark, f"{folder}/seen", _SCORE_SCHEMA)
        self._rates = KeyedTable(
            spark, f"{folder}/rates", _FLAG_RATE_SCHEMA, _WINDOW_KEY
        )

    def changes(self, scores: DataFrame) -> DataFrame:
        return _usable_scores_with_thresholds(scores, self._detectors)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The batch id is committed with the rates, so a replayed batch is not double-counted.
        if self._rates.note == batch_id:
            return
        new_scores = self._seen.first_occurrences(batch, batch_id)
        deltas = summarize(
            new_scores.withColumn(
                "window_start", window("scored_at", WINDOW, SLIDE).start
            ),
            _WINDOW_KEY,
            scored="count(*)",
            flagged="count_if(human_score < threshold)",
        )

        def merge_counts(existing: DataFrame) -> DataFrame:
            combined = existing.drop("flag_rate").unionByName(deltas)
            totals = summarize(
                combined, _WINDOW_KEY, scored="sum(scored)", flagged="sum(flagged)"
            )
            return derive(totals, flag_rate="flagged / scored")

        with cached(deltas):
            self._rates.revise(deltas, merge_counts, note=batch_id)

    def read(self) -> DataFrame:
        return self._rates.read()


class LiveDetectorMetrics(LiveTable):
    """Confusion matrix counts and F-score per detector over the reviewed attempts.

    Predictions and reviews are both stored as *label events*, keeping the latest per attempt and
    source. Reviews have a null ``detector_id``. Each batch updates the counts incrementally with
    the deltas for the affected attempts.
    """

    def __init__(self, spark: SparkSession, folder: str, detectors: DataFrame):
        super().__init__(spark, folder)
        self._detectors = detectors
        self._opinions = KeyedTable(
            spark, f"{folder}/opinions", _LABEL_EVENT_SCHEMA, ["traj_id"]
        )
        self._standings = KeyedTable(
            spark, f"{folder}/standings", _METRICS_SCHEMA, ["detector_id"]
        )

    def changes(self, scores: DataFrame, reviews: DataFrame) -> DataFrame:
        classified = derive(
            _usable_scores_with_thresholds(scores, self._detectors),
            label=predict_label("threshold"),
        )
        # Break timestamp ties in favor of the prediction from the lower score.
        predictions = classified.selectExpr(
            "traj_id",
            "detector_id",
            "scored_at AS stated_at",
            "-label AS priority",
            "label",
        )
        true_labels = reviews.selectExpr(
            "traj_id", "reviewed_at AS stated_at", "review_id AS priority", "label"
        )
        return predictions.unionByName(true_labels, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = batch.select("traj_id").distinct()
        before = self._opinions.lookup(batch_keys)
        latest = summarize(
            before.unionByName(batch),
            ["traj_id", "detector_id"],
            opinion="max(struct(stated_at, priority, label))",
        )
        with cached(latest.select("traj_id", "detector_id", "opinion.*")) as after:
            # Commit the counts first, with the batch id, so a replayed batch is not double-counted.
            if self._standings.note != batch_id:
                self._standings.replace(
                    self._detectors, self._moved(before, after), note=batch_id
                )
            self._opinions.replace(batch_keys, after)

    def _moved(self, before: DataFrame, after: DataFrame) -> DataFrame:
        signed = derive(before, sign="-1").unionByName(derive(after, sign="1"))
        true_labels = signed.where("detector_id IS NULL").selectExpr(
            "traj_id", "sign", "label AS truth"
        )
        deltas = signed.join(true_labels, ["traj_id", "sign"]).selectExpr(
            "detector_id",
            *(
                f"if(label = {predicted} AND truth = {actual}, sign, 0) AS {cell}"
                for cell, (predicted, actual) in _CONFUSION_CELLS.items()
            ),
        )
        return self._completed(self._standings.read().drop("score").unionByName(deltas))

    def _completed(self, counts: DataFrame) -> DataFrame:
        totals = summarize(
            counts,
            ["detector_id"],
            **{cell: f"sum({cell})" for cell in _CONFUSION_CELLS},
        )
        all_detectors = self._detectors.select("detector_id").join(
            totals, "detector_id", "left"
        )
        return derive(all_detectors.fillna(0), score=f_score())

    def read(self) -> DataFrame:
        metrics = self._standings.read()
        return self._completed(metrics) if self._standings.note is None else metrics
