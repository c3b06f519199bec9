"""The raw point log: one row per captured point, with duplicate, missing and out-of-order rows.

A *logged point* is the complete row retained after deduplicating by attempt and position: the
earliest received, with ties broken by the lowest ``x``, ``y`` and ``t``.
"""

from pyspark.sql import DataFrame

from cursorsift.functions.arrays import last
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.ordering import median_of_totals, with_running_totals
from cursorsift.operators.skew import broadcast_if_small, salted_join
from cursorsift.schema import PATH_TYPE
from cursorsift.sources.storage import materialize

IS_COMPLETE = "x IS NOT NULL AND y IS NOT NULL AND t IS NOT NULL"
LATE_THRESHOLD = "INTERVAL 10 MINUTES"
ANSWER_TIMEOUT = "INTERVAL 2 MINUTES"

# Extracts the path from a `log` column produced by `collect_points`.
LOGGED_PATH = f"CAST(arrays_zip(log.x, log.y, log.t) AS {PATH_TYPE})"
LOG_TYPE = "array<struct<seq:int,received_at:timestamp_ntz,x:int,y:int,t:bigint>>"

# Positions per window partition when comparing adjacent rows, so no attempt overloads a task.
_POSITIONS_PER_BLOCK = 4096

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1%.
_SKETCH_BITS = 13


def collect_points(log: DataFrame) -> DataFrame:
    """Collect each attempt's logged points and arrival times into ``log``, sorted by ``seq``.

    Points are deduplicated first, so the collected array never grows beyond the path itself.
    """
    complete = log.where(IS_COMPLETE)
    deduped = summarize(
        complete, ["traj_id", "seq"], point="min(struct(seq, received_at, x, y, t))"
    )
    return summarize(deduped, ["traj_id"], log="sort_array(collect_list(point))")


def assemble_trajectories(log: DataFrame, challenges: DataFrame) -> DataFrame:
    """Reconstruct attempts from the log, with their targets and counts of missing positions."""
    n_present = "size(filter(log.seq, position -> position >= 0))"
    paths = collect_points(log).selectExpr(
        "traj_id",
        f"{LOGGED_PATH} AS points",
        f"greatest({last('log')}.seq + 1L, 0) - {n_present} AS missing_points",
    )
    targets = challenges.select("traj_id", "target_x", "target_y").distinct()
    return paths.join(targets, "traj_id", "left")


def audit_log(log: DataFrame) -> DataFrame:
    """Count incomplete, accepted, repeated, conflicting and late rows per arrival day.

    A single aggregation finds the logged points. Only positions sent more than once are then
    joined back to the log, to distinguish duplicates from conflicts.
    """
    position = "struct(traj_id, seq, struct(won.x, won.y, won.t) AS logged)"
    deduped = summarize(
        log.where(IS_COMPLETE),
        ["traj_id", "seq"],
        copies="count(*)",
        won="min(struct(received_at, x, y, t))",
    ).selectExpr(
        "date(won.received_at) AS received_day",
        f"if(copies > 1, {position}, NULL) AS resent",
    )
    point_counts = materialize(summarize(deduped, deduped.columns, n="count(*)"))
    resent = broadcast_if_small(
        point_counts.where("resent IS NOT NULL").select("resent.*")
    )
    received = summarize(
        derive(
            log.join(resent, ["traj_id", "seq"], "left"),
            received_day="date(received_at)",
        ),
        ["received_day"],
        n_rows="count(*)",
        n_incomplete=f"count_if(NOT ({IS_COMPLETE}))",
        n_conflicting=f"count_if({IS_COMPLETE} AND struct(x, y, t) != logged)",
        n_late=f"count_if(received_at > moved_at + {LATE_THRESHOLD})",
    )
    accepted = summarize(point_counts, ["received_day"], n_accepted="sum(n)")
    counts = received.join(accepted, "received_day", "left").fillna(0)
    return counts.selectExpr(
        "received_day",
        "n_rows",
        "n_incomplete",
        "n_accepted",
        "n_rows - n_incomplete - n_accepted - n_conflicting AS n_repeated",
        "n_conflicting",
        "n_late",
    )


def _sampling_intervals(log: DataFrame) -> DataFrame:
    """Return (device_id, traj_id, dt) for each position whose immediate predecessor was logged."""
    valid = log.where("device_id IS NOT NULL AND t IS NOT NULL")
    timestamps = summarize(valid, ["device_id", "traj_id", "seq"], t="min(t)")
    # Replicate each block's last position into the next block, so lag() works across the boundary.
    block, next_block = (
        f"floor((seq + {shift}L) / {_POSITIONS_PER_BLOCK})" for shift in (0, 1)
    )
    blocks = derive(timestamps, block=f"explode(sequence({block}, {next_block}))")
    window = "OVER (PARTITION BY device_id, traj_id, block ORDER BY seq)"
    intervals = derive(
        blocks, dt=f"if(lag(seq) {window} = seq - 1L, t - lag(t) {window}, NULL)"
    )
    return intervals.where("dt IS NOT NULL").select("device_id", "traj_id", "dt")


def device_rhythm(log: DataFrame) -> DataFrame:
    """Compute each device's median and modal sampling interval; scripts are far more regular."""
    interval_counts = materialize(
        summarize(
            _sampling_intervals(log), ["device_id", "traj_id", "dt"], n="count(*)"
        )
    )
    attempt_counts = summarize(
        interval_counts, ["device_id"], attempts="count(DISTINCT traj_id)"
    )
    histogram = summarize(interval_counts, ["device_id", "dt"], n="sum(n)")
    interval_stats = summarize(
        with_running_totals(histogram, ["device_id"], ["dt"], ["n"]),
        ["device_id"],
        n_intervals="sum(n)",
        median_dt=median_of_totals("dt", "n"),
        modal_dt="max_by(dt, struct(n, -dt))",
        modal_share="max(n) / sum(n)",
    )
    return attempt_counts.join(interval_stats, "device_id")


def approx_cell_reach(
    log: DataFrame, cell_x: int = 200, cell_y: int = 100
) -> DataFrame:
    """Estimate distinct attempts and devices per screen cell, daily and overall (``all``).

    The log is scanned once; the daily sketches are merged for the overall estimate.
    """
    cells = log.where("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "date(received_at) AS day",
        f"floor(x / {cell_x}) AS gx",
        f"floor(y / {cell_y}) AS gy",
        "traj_id",
        "device_id",
    )
    daily = summarize(
        cells,
        ["day", "gx", "gy"],
        n_rows="count(*)",
        attempts=f"hll_sketch_agg(traj_id, {_SKETCH_BITS})",
        devices=f"hll_sketch_agg(device_id, {_SKETCH_BITS})",
    )
    return summarize(
        derive(daily, period="explode(array(string(day), 'all'))"),
        ["period", "gx", "gy"],
        n_rows="sum(n_rows)",
        attempts="hll_sketch_estimate(hll_union_agg(attempts, true))",
        devices="hll_sketch_estimate(hll_union_agg(devices, true))",
    )


def challenge_outcomes(challenges: DataFrame, log: DataFrame) -> DataFrame:
    """Count each challenge's points received within two minutes and mark it answered or expired."""
    issued = challenges.select("traj_id", "issued_at").distinct()
    arrivals = log.select("traj_id", "seq", "received_at")
    joined = salted_join(arrivals, issued, ["traj_id"], spread_by="seq, received_at")
    on_time_stats = summarize(
        joined.where(f"received_at BETWEEN issued_at AND issued_at + {ANSWER_TIMEOUT}"),
        ["traj_id"],
        positions="count(DISTINCT seq)",
        first_received_at="min(received_at)",
    )
    return issued.join(on_time_stats, "traj_id", "left").selectExpr(
        "traj_id",
        "issued_at",
        "coalesce(positions, 0) AS points_in_time",
        "first_received_at",
        "if(positions IS NULL, 'expired', 'answered') AS outcome",
    )
