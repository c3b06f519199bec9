"""Merge label corrections into a stored copy of the attempts table."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.functions.attempts import IS_LABELED
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import salted_join
from cursorsift.schema import TABLE_SCHEMAS
from cursorsift.sources.keyed_table import KeyedTable
from cursorsift.sources.storage import materialize
from cursorsift.sources.tables import read_table

_REVIEW_STATE_SCHEMA = "old_label int, n_reviews bigint, reviewed_at timestamp_ntz"
_LATEST_REVIEW = "max(struct(reviewed_at, review_id, label))"


def with_reviewed_labels(attempts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Set ``label`` from the latest valid review, if any, keeping the original as ``old_label``."""
    valid_reviews = reviews.where(f"label IS NULL OR {IS_LABELED}")
    latest_reviews = summarize(valid_reviews, ["traj_id"], ruling=_LATEST_REVIEW)
    joined = attempts.withColumnRenamed("label", "old_label").join(
        latest_reviews, "traj_id", "left"
    )
    return derive(joined, label="if(ruling IS NULL, old_label, ruling.label)").drop(
        "ruling"
    )


class ReviewedAttempts:
    """A copy of the attempts table with reviewed labels, plus the review history.

    Each label is recomputed from all of the attempt's valid reviews, taking the latest and breaking
    ties by highest ``review_id``. Applying batches is therefore idempotent and order-independent,
    and an interrupted batch can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        attempts_schema = f"{TABLE_SCHEMAS['attempts']}, {_REVIEW_STATE_SCHEMA}"
        reviews_schema = f"{TABLE_SCHEMAS['label_reviews']}, reason string"
        self._attempts = KeyedTable(
            spark, f"{folder}/attempts", attempts_schema, ["traj_id"]
        )
        self._ledger = KeyedTable(
            spark, f"{folder}/reviews", reviews_schema, ["review_id"]
        )

    def read(self) -> DataFrame:
        """Return the attempts with their current ``label`` and original ``old_label``."""
        return self._attempts.read()

    def rejected(self) -> DataFrame:
        """Return the rejected reviews with their rejection ``reason``."""
        return self._ledger.read().where("reason IS NOT NULL")

    def add_attempts(self, attempts: DataFrame) -> None:
        """Insert the attempts that are not already stored."""
        new_attempts = attempts.join(self.read(), "traj_id", "left_anti")
        self._attempts.append(
            derive(new_attempts, old_label="label", n_reviews="0", reviewed_at="NULL")
        )

    def apply(self, reviews: DataFrame) -> None:
        """Upsert a batch of reviews and relabel their attempts; a null label clears the label."""
        known_ids = self.read().selectExpr("traj_id", "true AS is_known")
        rejection_reason = f"""CASE
            WHEN is_known IS NULL THEN 'unknown_attempt'
            WHEN NOT {IS_LABELED} THEN 'bad_label'
        END"""
        joined = salted_join(
            reviews, known_ids, ["traj_id"], spread_by="review_id", how="left"
        )
        batch = materialize(derive(joined, reason=rejection_reason).drop("is_known"))
        self._ledger.upsert(batch)

        review_summary = summarize(
            self._ledger.read().where("reason IS NULL"),
            ["traj_id"],
            n_reviews="count(*)",
            winner=_LATEST_REVIEW,
        ).select("traj_id", "n_reviews", "winner.reviewed_at", "winner.label")
        updates = materialize(
            review_summary.join(batch.select("traj_id").distinct(), "traj_id")
        )
        self._attempts.revise(
            updates,
            lambda existing: existing.drop(*updates.columns[1:]).join(
                updates, "traj_id"
            ),
        )


def merge_reviews(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Merge the input attempts and reviews into the reviewed attempts in ``output_folder``."""
    reviewed_attempts = ReviewedAttempts(spark, output_folder)
    reviewed_attempts.add_attempts(read_table(spark, input_folder, "attempts"))
    reviewed_attempts.apply(read_table(spark, input_folder, "label_reviews"))
    return reviewed_attempts.read()
