"""Batch queries over the live traffic tables: the pointer log and challenges."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.operators import pointer_log
from cursorsift.sources.tables import read_table


def assemble_trajectories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct attempts from the pointer log and join them to their targets."""
    log_df = read_table(spark, sf_dir, "pointer_log")
    return pointer_log.assemble_trajectories(
        log_df, read_table(spark, sf_dir, "challenges")
    )


def pointer_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incomplete, duplicate, conflicting and late pointer log rows per day."""
    return pointer_log.audit_log(read_table(spark, sf_dir, "pointer_log"))


def device_rhythm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sampling interval statistics for each device across all its attempts."""
    return pointer_log.device_rhythm(read_table(spark, sf_dir, "pointer_log"))


def approx_cell_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct attempt and device counts per screen region, by day and overall."""
    return pointer_log.approx_cell_reach(read_table(spark, sf_dir, "pointer_log"))
