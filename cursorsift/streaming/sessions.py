"""Sessionize device activity to expose bursts of automated attempts.

Time is bucketed into *slots* the length of the session gap. A device's rows within a slot always
share a session, so sessionization needs only one row per device and slot, even for hot devices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import lookup_join
from cursorsift.sources.keyed_table import KeyedTable, any_of, compute_covering_ranges
from cursorsift.sources.storage import cached
from cursorsift.streaming.live_table import LiveTable

# Inactivity longer than this ends a session.
GAP_MINUTES = 5

_GAP = f"INTERVAL {GAP_MINUTES} MINUTES"
_SLOT_EXPR = (
    f"timestampdiff(MINUTE, TIMESTAMP_NTZ'0001-01-01', moved_at) div {GAP_MINUTES}"
)
_ACTIVITY_SCHEMA = (
    "traj_id bigint, device_id bigint, seq int, moved_at timestamp_ntz, batch_id bigint"
)
_SESSION_SCHEMA = (
    "device_id bigint, first_moved_at timestamp_ntz, last_moved_at timestamp_ntz, "
    "attempts bigint, points bigint"
)
_ATTEMPT_KEY = ["traj_id", "device_id"]
_SESSION_KEY = ["device_id", "session"]
_SLOT_KEY = ["device_id", "slot", "is_new"]


def _slot_spans(events: DataFrame) -> DataFrame:
    return summarize(
        events, _SLOT_KEY, first_moved_at="min(moved_at)", last_moved_at="max(moved_at)"
    )


def _assign_sessions(existing: DataFrame, slots: DataFrame) -> DataFrame:
    """Union existing sessions with slots and assign each row its updated ``session``.

    Slots from earlier batches also get ``old_session``, identifying their existing session.
    """
    window_spec = (
        "PARTITION BY device_id ORDER BY first_moved_at, is_new NULLS FIRST ROWS"
    )
    prev_end = f"max(last_moved_at) OVER ({window_spec} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_window = f"OVER ({window_spec} UNBOUNDED PRECEDING)"
    return derive(
        derive(
            existing.unionByName(slots, True),
            opens=f"first_moved_at > {prev_end} + {_GAP}",
        ),
        session=f"count_if(opens) {running_window}",
        old_session=f"if(is_new, NULL, count(points) {running_window})",
    )


def _session_count_deltas(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Compute attempt and point count deltas, correcting double counts when sessions merge."""
    slots = spans.where("slot IS NOT NULL").select(*_SLOT_KEY, "session", "old_session")
    sessionized = lookup_join(events, slots, _SLOT_KEY, spread_by="traj_id, seq")
    per_attempt = summarize(
        summarize(
            sessionized,
            [*_SESSION_KEY, "traj_id", "seq"],
            was_in="collect_set(old_session)",
        ),
        [*_SESSION_KEY, "traj_id"],
        attempts="1 - size(array_distinct(flatten(collect_set(was_in))))",
        points="sum(1 - size(was_in))",
    )
    return per_attempt.drop("traj_id")


class LiveSessions(LiveTable):
    """One row per session with exact attempt and point counts.

    Each batch reads only adjacent sessions and the earlier rows of its own attempts, then applies
    deltas to the stored counts; sessions are never fully recounted. When sessions merge, only an
    attempt longer than the gap can have been counted in both, so long attempts are tracked in a
    separate table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._activity = KeyedTable(
            spark, f"{folder}/activity", _ACTIVITY_SCHEMA, _ATTEMPT_KEY
        )
        self._long_attempts = KeyedTable(
            spark,
            f"{folder}/long_attempts",
            "traj_id bigint, device_id bigint",
            ["device_id"],
        )
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", _SESSION_SCHEMA, ["last_moved_at", "device_id"]
        )

    def changes(self, log: DataFrame) -> DataFrame:
        valid_events = log.where("device_id IS NOT NULL AND moved_at IS NOT NULL")
        return valid_events.select(*_ATTEMPT_KEY, "seq", "moved_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Sessions are committed last, with the batch id, so a replayed batch is not double-counted.
        if self._sessions.note == batch_id:
            return
        new_events = derive(batch, slot=_SLOT_EXPR, is_new="true")
        with cached(_slot_spans(new_events)) as slots, cached(
            self._bordering(slots)
        ) as existing:
            prior_events = self._earlier_rows(
                batch, batch_id, _assign_sessions(existing, slots)
            )
            events = new_events.unionByName(prior_events)
            self._activity.append(derive(batch, batch_id=f"{batch_id}L"))
            per_attempt = summarize(
                events, _ATTEMPT_KEY, is_long=f"max(moved_at) > min(moved_at) + {_GAP}"
            )
            self._long_attempts.append(per_attempt.where("is_long"))

            sessionized = _assign_sessions(
                existing, slots.unionByName(_slot_spans(prior_events))
            )
            with_change_flag = derive(
                sessionized,
                changed="any(is_new) OVER (PARTITION BY device_id, session)",
            )
            with cached(with_change_flag.where("changed")) as spans:
                sessions = summarize(
                    spans.unionByName(_session_count_deltas(events, spans), True),
                    _SESSION_KEY,
                    first_moved_at="min(first_moved_at)",
                    last_moved_at="max(last_moved_at)",
                    attempts="sum(attempts)",
                    points="sum(points)",
                )
                self._sessions.replace(existing, sessions, note=batch_id)

    def _bordering(self, slots: DataFrame) -> DataFrame:
        """Return existing sessions within the session gap of a slot for the same device."""
        first = col("first_moved_at")
        last = col("last_moved_at")
        gap = expr(_GAP)
        ranges, _ = compute_covering_ranges(slots, "first_moved_at")
        in_range = any_of(
            (last >= low - gap) & (first <= high + 2 * gap) for low, high in ranges
        )
        bounds = slots.select("device_id", first - gap, last + gap).toDF(
            "device", "since", "until"
        )
        join_expr = (
            "device_id = device AND last_moved_at >= since AND first_moved_at <= until"
        )
        return (
            self._sessions.read()
            .where(in_range)
            .join(bounds, expr(join_expr), "left_semi")
        )

    def _earlier_rows(
        self, batch: DataFrame, batch_id: int, sessionized: DataFrame
    ) -> DataFrame:
        """Read prior events of the batch's attempts and of long attempts on devices with merges."""
        merges = summarize(sessionized, _SESSION_KEY, merged="count(points)").where(
            "merged > 1"
        )
        long_attempts = self._long_attempts.lookup(merges)
        attempt_keys = batch.select(_ATTEMPT_KEY).unionByName(long_attempts).distinct()
        prior_events = self._activity.narrow_to(attempt_keys).where(
            f"batch_id < {batch_id}"
        )
        return derive(prior_events.drop("batch_id"), slot=_SLOT_EXPR, is_new="false")

    def read(self) -> DataFrame:
        return self._sessions.read()
