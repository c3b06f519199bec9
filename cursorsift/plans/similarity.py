"""Similarity queries over attempts: replay detection and nearest-neighbor search."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.operators import near_copies, neighbors, replays
from cursorsift.sources.tables import read_attempts, read_table


def replayed_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find attempts with identical movement, regardless of start position and start time."""
    return replays.replayed_paths(read_attempts(spark, sf_dir))


def near_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate replays that differ by slight jitter or playback speed."""
    return near_copies.find_near_replays(read_attempts(spark, sf_dir))


def replay_device_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rings (connected components) of devices linked by shared replayed recordings."""
    log_df = read_table(spark, sf_dir, "pointer_log")
    return replays.replay_device_rings(log_df, read_table(spark, sf_dir, "challenges"))


def nearest_labeled_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest labeled neighbors of each unlabeled attempt by path shape."""
    return neighbors.nearest_labeled_paths(read_attempts(spark, sf_dir))
