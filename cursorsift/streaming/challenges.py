"""Track which challenges were answered in time, even if points arrive before their challenge."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.operators.pointer_log import challenge_outcomes
from cursorsift.sources.keyed_table import KeyedTable
from cursorsift.sources.storage import cached
from cursorsift.streaming.live_table import LiveTable

_ARRIVAL_SCHEMA = "traj_id bigint, seq int, received_at timestamp_ntz"
_OUTCOME_SCHEMA = (
    "traj_id bigint, issued_at timestamp_ntz, points_in_time bigint, "
    "first_received_at timestamp_ntz, outcome string"
)


class LiveOutcomes(LiveTable):
    """One row per challenge, marked ``expired`` until an on-time point is processed.

    A stream-stream outer join emits an unmatched row only after the watermark rules out a match,
    and cannot retract it. Instead, this table stores point arrivals, and each batch recomputes the
    outcomes of the affected challenges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._arrivals = KeyedTable(
            spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA, ["traj_id"]
        )
        self._outcomes = KeyedTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, ["traj_id"]
        )

    def changes(self, challenges: DataFrame, log: DataFrame) -> DataFrame:
        points = log.select("traj_id", "seq", "received_at")
        return challenges.select("traj_id", "issued_at").unionByName(points, True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Only distinct sequence numbers are counted, so appending a replayed batch is safe.
        self._arrivals.append(
            batch.where("issued_at IS NULL").drop("issued_at").distinct()
        )

        batch_keys = batch.select("traj_id").distinct()
        existing = self._outcomes.lookup(batch_keys).select("traj_id", "issued_at")
        issued = existing.union(
            batch.where("issued_at IS NOT NULL").select(existing.columns)
        )
        with cached(issued.distinct()) as challenges:
            arrivals = self._arrivals.narrow_to(challenges)
            self._outcomes.replace(challenges, challenge_outcomes(challenges, arrivals))

    def read(self) -> DataFrame:
        return self._outcomes.read()
