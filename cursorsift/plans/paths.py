"""Queries that split the stored attempts into points, steps and segments."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.operators import motion, segments, shapes
from cursorsift.sources.tables import read_attempts, read_table


def explode_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each path into one row per point, for plots and ad hoc analysis."""
    return motion.explode_points(read_table(spark, sf_dir, "attempts"))


def step_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the deltas, distance and midpoint time between adjacent points."""
    return motion.step_deltas(read_attempts(spark, sf_dir))


def step_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the speed and velocity of each step with a positive duration."""
    return motion.step_velocity(read_attempts(spark, sf_dir))


def step_acceleration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the acceleration between consecutive steps with a positive duration."""
    return motion.step_acceleration(read_attempts(spark, sf_dir))


def step_heading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the heading of each step with nonzero displacement."""
    return motion.step_heading(read_attempts(spark, sf_dir))


def step_turn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the signed turning angle between consecutive steps with nonzero displacement."""
    return motion.step_turn(read_attempts(spark, sf_dir))


def backtrack_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every segment in which the pointer backtracks to the left."""
    return segments.backtrack_runs(read_attempts(spark, sf_dir))


def stroke_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each path into strokes at its pauses."""
    return segments.stroke_segments(read_attempts(spark, sf_dir))


def resample_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each path to 32 evenly spaced points so that shapes can be overlaid."""
    return shapes.resample_paths(read_attempts(spark, sf_dir))


def simplify_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simplify each path to its corner points, preserving overshoots and jumps."""
    return shapes.simplify_paths(read_table(spark, sf_dir, "attempts"))
