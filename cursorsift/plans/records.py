"""Queries that read, validate, store and export attempt records."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.functions.records import POINTS_FIELD, TARGET_FIELD
from cursorsift.jobs import ingest, label_merge, reports
from cursorsift.operators import records
from cursorsift.plans.inputs import delivered_files
from cursorsift.schema import TRAINING_SET
from cursorsift.sources import text
from cursorsift.sources.storage import scratch_folder
from cursorsift.sources.tables import read_archived_lines, read_table


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each non-blank raw line with its first validation error, or null if it is valid."""
    return records.validate_records(read_archived_lines(spark, sf_dir))


def scan_labeled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid line of the training files into a typed attempt, keeping duplicates."""
    lines = text.read_deliveries(spark, delivered_files(spark, sf_dir, TRAINING_SET))
    return text.scan_records(lines.select("line"), labeled=True)


def scan_unlabeled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each valid line of the test files into a typed attempt with a null label."""
    folder = scratch_folder(spark, "deliveries")
    text.write_deliveries(read_table(spark, sf_dir, "test_lines"), folder)
    return text.scan_records(
        text.read_deliveries(spark, folder).drop("delivery"), labeled=False
    )


def _read_field(spark: SparkSession, sf_dir: str, field: str) -> DataFrame:
    lines = records.valid_lines(validate_records(spark, sf_dir))
    return lines.selectExpr("dataset", "delivery", "traj_id", f"{field} AS field")


def parse_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the point list of each valid line."""
    return records.parse_points(_read_field(spark, sf_dir, POINTS_FIELD), "field").drop(
        "field"
    )


def parse_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the target coordinates of each valid line."""
    return records.parse_target(_read_field(spark, sf_dir, TARGET_FIELD), "field").drop(
        "field"
    )


def ingest_attempt_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all delivered files into a typed table and return ingestion counts per delivery."""
    files = delivered_files(spark, sf_dir)
    return ingest.ingest_files(spark, files, scratch_folder(spark, "ingest"))


def upsert_attempt_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries sequentially and summarize each attempt in the final table."""
    files = delivered_files(spark, sf_dir)
    return ingest.upsert_deliveries(
        spark, files, scratch_folder(spark, "upsert")
    ).selectExpr(
        "dataset",
        "traj_id",
        "array_min(deliveries) AS first_delivery",
        "array_max(deliveries) AS last_delivery",
        "bigint(size(deliveries)) AS n_deliveries",
        "bigint(size(points.x)) AS n_points",
        "target_x",
        "target_y",
        "label",
    )


def merge_label_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge label reviews into a copy of the attempts and return the old and new labels."""
    return label_merge.merge_reviews(
        spark, sf_dir, scratch_folder(spark, "labels")
    ).selectExpr(
        "traj_id",
        "old_label",
        "label",
        "n_reviews",
        "reviewed_at",
        "label IS DISTINCT FROM old_label AS changed",
    )


def export_attempt_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored attempts as text records and read the lines back."""
    return reports.export_attempt_lines(spark, sf_dir, scratch_folder(spark, "export"))
