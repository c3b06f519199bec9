"""Factories that connect each streaming job to its sources in an input folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cursorsift.sources.tables import read_table, stream_table
from cursorsift.sources.text import stream_deliveries
from cursorsift.streaming.attempts import LiveFeatures, LiveVerdicts
from cursorsift.streaming.challenges import LiveOutcomes
from cursorsift.streaming.detectors import LiveFlagRates, LiveDetectorMetrics
from cursorsift.streaming.lines import IngestedLines
from cursorsift.streaming.live_table import LiveTable
from cursorsift.streaming.sessions import LiveSessions


class StreamJob(NamedTuple):
    """A live table and its source streams."""

    table: LiveTable
    sources: list[DataFrame]

    def run(self, every: str | None = None) -> DataFrame:
        """Process all available data and return the result, or keep running if ``every`` is set."""
        self.table.follow(*self.sources, every=every).awaitTermination()
        return self.table.read()


def _read_streams(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    return [stream_table(spark, folder, name) for name in table_names]


def ingest_lines(
    spark: SparkSession, input_folder: str, output_folder: str
) -> StreamJob:
    """Append each new record that arrives in a delivery folder."""
    return StreamJob(
        IngestedLines(spark, output_folder), [stream_deliveries(spark, input_folder)]
    )


def attempt_features(
    spark: SparkSession, input_folder: str, output_folder: str
) -> StreamJob:
    """Incrementally update each live attempt's motion features."""
    table = LiveFeatures(spark, output_folder)
    return StreamJob(table, _read_streams(spark, input_folder, "pointer_log"))


def score_attempts(
    spark: SparkSession, input_folder: str, output_folder: str
) -> StreamJob:
    """Score live attempts with the detector saved at ``<output_folder>/model``."""
    table = LiveVerdicts(spark, output_folder, f"{output_folder}/model")
    return StreamJob(table, _read_streams(spark, input_folder, "pointer_log"))


def challenge_outcomes(
    spark: SparkSession, input_folder: str, output_folder: str
) -> StreamJob:
    """Track which challenges were answered in time."""
    table = LiveOutcomes(spark, output_folder)
    return StreamJob(
        table, _read_streams(spark, input_folder, "challenges", "pointer_log")
    )


def device_sessions(
    spark: SparkSession, input_folder: str, output_folder: str
) -> StreamJob:
    """Group each device's activity into sessions."""
    table = LiveSessions(spark, output_folder)
    return StreamJob(table, _read_streams(spark, input_folder, "pointer_log"))


def flag_rate(spark: SparkSession, input_folder: str, output_folder: str) -> StreamJob:
    """Monitor the fraction of scores that each detector flags."""
    table = LiveFlagRates(
        spark, output_folder, read_table(spark, input_folder, "detectors")
    )
    return StreamJob(table, _read_streams(spark, input_folder, "detector_scores"))


def review_score(
    spark: SparkSession, input_folder: str, output_folder: str
) -> StreamJob:
    """Incrementally update each detector's F-score against the label reviews."""
    table = LiveDetectorMetrics(
        spark, output_folder, read_table(spark, input_folder, "detectors")
    )
    return StreamJob(
        table, _read_streams(spark, input_folder, "detector_scores", "label_reviews")
    )


STREAMS = {
    "ingest-lines": ingest_lines,
    "attempt-features": attempt_features,
    "score-attempts": score_attempts,
    "challenge-outcomes": challenge_outcomes,
    "device-sessions": device_sessions,
    "flag-rate": flag_rate,
    "review-score": review_score,
}
