"""Detect replayed recordings, which look human individually and show up only as duplicates."""

from pyspark.sql import DataFrame

from cursorsift.functions.arrays import bind, first
from cursorsift.functions.attempts import PATH
from cursorsift.operators.columns import derive
from cursorsift.operators.components import connected_components
from cursorsift.operators.pointer_log import collect_points
from cursorsift.operators.skew import with_group_totals
from cursorsift.schema import MACHINE
from cursorsift.sources.storage import materialize

# Shorter paths can match by chance.
MIN_POINTS = 10


def relative_to_first(values: str) -> str:
    """Build an expression that subtracts an array's first element from every element."""
    return bind("origin", first(values), f"transform({values}, e -> e - origin)")


def digest(values: str) -> str:
    """Build an expression that hashes a long array into a 32-byte grouping or join key."""
    return f"unhex(sha2(string({values}), 256))"


def _movement_fingerprint(path: str) -> str:
    """Build a path hash that is invariant to shifts in x, y or t, and null for short paths."""
    offsets = " || ".join(relative_to_first(f"{path}.{axis}") for axis in "xyt")
    return f"if(size({path}) >= {MIN_POINTS}, {digest(offsets)}, NULL)"


def replayed_paths(attempts: DataFrame) -> DataFrame:
    """Return attempts with a duplicate movement fingerprint, with their group's id and counts."""
    paths = attempts.selectExpr("traj_id", "label", f"{PATH} AS path")
    fingerprints = materialize(
        derive(paths, movement=_movement_fingerprint("path")).drop("path")
    )
    grouped = with_group_totals(
        fingerprints.where("movement IS NOT NULL"),
        ["movement"],
        spread_by="traj_id",
        group_id=("min", "traj_id"),
        group_size=("sum", "1"),
        known_machines=("sum", f"int(label <=> {MACHINE})"),
    )
    return grouped.where("group_size > 1").drop("movement", "label")


def replay_device_rings(log: DataFrame, challenges: DataFrame) -> DataFrame:
    """Group devices into rings: connected components of devices that share recordings.

    Each device is linked only to the lowest device id with the same movement fingerprint, which
    yields the same components as linking all pairs.
    """
    fingerprints = collect_points(log).selectExpr(
        "traj_id", f"{_movement_fingerprint('log')} AS movement"
    )
    devices = (
        challenges.where("device_id IS NOT NULL")
        .select("traj_id", "device_id")
        .distinct()
    )
    senders = materialize(
        fingerprints.join(devices, "traj_id").drop("traj_id").distinct()
    )
    edges = with_group_totals(
        senders.where("movement IS NOT NULL"),
        ["movement"],
        "device_id",
        other=("min", "device_id"),
    )
    rings = connected_components(edges.selectExpr("device_id AS node", "other"))
    rings_with_size = with_group_totals(
        rings, ["component"], "node", ring_size=("sum", "1")
    )
    return rings_with_size.selectExpr(
        "node AS device_id", "component AS ring_id", "ring_size"
    )
