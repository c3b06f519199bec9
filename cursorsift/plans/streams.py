"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.functions.arrays import first, last
from cursorsift.jobs.training import fit_and_save
from cursorsift.models.presets import FOREST
from cursorsift.sources.storage import scratch_folder
from cursorsift.sources.tables import read_table
from cursorsift.sources.text import write_deliveries
from cursorsift.streaming import jobs


def stream_ingest_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append valid, deduplicated records from incoming test files and summarize each record."""
    landing_dir = scratch_folder(spark, "inbox")
    write_deliveries(read_table(spark, sf_dir, "test_lines"), landing_dir)
    ingested_df = jobs.ingest_lines(
        spark, landing_dir, scratch_folder(spark, "ingested")
    ).run()
    return ingested_df.selectExpr(
        "dataset",
        "traj_id",
        "bigint(size(points.t)) AS n_points",
        f"{last('points.t')} - {first('points.t')} AS duration",
        "target_x",
        "target_y",
    )


def stream_attempt_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each live attempt's motion features as its points arrive."""
    return jobs.attempt_features(
        spark, sf_dir, scratch_folder(spark, "live-features")
    ).run()


def stream_score_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the forest model, then rescore each live attempt as its points arrive."""
    folder = scratch_folder(spark, "live-verdicts")
    fit_and_save(spark, sf_dir, folder, FOREST)
    return jobs.score_attempts(spark, sf_dir, folder).run()


def stream_challenge_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Determine whether each challenge was answered within two minutes."""
    return jobs.challenge_outcomes(
        spark, sf_dir, scratch_folder(spark, "live-outcomes")
    ).run()


def stream_device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each device's activity, splitting on inactivity gaps of over five minutes."""
    return jobs.device_sessions(
        spark, sf_dir, scratch_folder(spark, "live-sessions")
    ).run()


def stream_flag_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of scores each detector flags over one-hour sliding windows."""
    return jobs.flag_rate(spark, sf_dir, scratch_folder(spark, "live-flag-rates")).run()


def stream_review_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each detector's F-score as new scores and label reviews supersede earlier ones."""
    return jobs.review_score(
        spark, sf_dir, scratch_folder(spark, "live-standings")
    ).run()
