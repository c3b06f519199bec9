"""Path kinematics: steps, velocities, accelerations, headings and turns.

A *step* connects two adjacent points and takes the index (``seq``) of the later one. It is *timed*
if ``dt > 0`` and *moving* if it changes ``x`` or ``y``. Each series is an array column in the same
row as its path, so none of these operators requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cursorsift.functions.arrays import (
    zero_if_below,
    differences,
    sequence_from_one,
    map_adjacent_pairs,
    rates,
    where_positive,
    drop_first,
)
from cursorsift.functions.attempts import PATH
from cursorsift.operators.columns import derive

ID_COLUMNS = ("traj_id",)

ANGLES = {
    "heading": "zip_with(moving_dy, moving_dx, (p, q) -> atan2(p, q))",
    "turn": "zip_with(cross_product, dot_product, (p, q) -> atan2(p, q))",
}


def _positions_where_positive(positions: str, filter_values: str) -> str:
    return f"CAST({where_positive(positions, filter_values)} AS array<int>)"


def with_coordinates(
    attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns, ``path``, ``n_steps`` and the arrays ``xs``, ``ys`` and ``ts``."""
    return derive(
        attempts.selectExpr(*keep, f"{PATH} AS path"),
        xs="CAST(path.x AS array<double>)",
        ys="CAST(path.y AS array<double>)",
        ts="CAST(path.t AS array<double>)",
        n_steps="greatest(size(path) - 1, 0)",
    )


def with_step_arrays(
    attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns, ``path``, ``n_steps`` and these arrays:

    * per point: ``xs``, ``ys`` and ``ts``, as doubles, which represent nine-digit integers exactly;
    * per step: ``seq``, ``dx``, ``dy``, ``dt``, the length ``dist`` and the midpoint time ``t_mid``.
    """
    deltas = derive(
        with_coordinates(attempts, keep),
        seq=sequence_from_one("n_steps"),
        dx=differences("xs"),
        dy=differences("ys"),
        dt=differences("ts"),
        t_mid=map_adjacent_pairs("ts", "(earlier + later) * 0.5D"),
    )
    return derive(deltas, dist="zip_with(dx, dy, (p, q) -> sqrt(p * p + q * q))")


def with_motion(attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Return the columns of ``with_step_arrays`` plus these arrays:

    * per timed step: ``timed_seq``, ``timed_mid``, ``v``, ``vx`` and ``vy``;
    * per pair of consecutive timed steps where time advances: ``paced_seq``, ``a``, ``ax``, ``ay``;
    * per moving step: ``moving_seq``, ``moving_dx``, ``moving_dy`` and ``heading``;
    * per pair of consecutive moving steps: ``cross_product``, ``dot_product`` and ``turn``.
    """
    first_order = derive(
        with_step_arrays(attempts, keep),
        timed_seq=_positions_where_positive("seq", "dt"),
        timed_mid=where_positive("t_mid", "dt"),
        v=rates("dist", "dt"),
        vx=rates("dx", "dt"),
        vy=rates("dy", "dt"),
        moving_seq=_positions_where_positive("seq", "dist"),
        moving_dx=where_positive("dx", "dist"),
        moving_dy=where_positive("dy", "dist"),
    )
    # Use integer arithmetic for turns, so a straight line is exactly 0 and a reversal exactly pi.
    second_order_inputs = derive(
        first_order,
        span=differences("timed_mid"),
        run="CAST(moving_dx AS array<bigint>)",
        rise="CAST(moving_dy AS array<bigint>)",
    )
    second_order = derive(
        derive(second_order_inputs, moves="arrays_zip(run, rise)"),
        paced_seq=_positions_where_positive(drop_first("timed_seq"), "span"),
        a=rates(differences("v"), "span"),
        ax=rates(differences("vx"), "span"),
        ay=rates(differences("vy"), "span"),
        cross_product=map_adjacent_pairs(
            "moves", "earlier.run * later.rise - earlier.rise * later.run"
        ),
        dot_product=map_adjacent_pairs(
            "moves", "earlier.run * later.run + earlier.rise * later.rise"
        ),
    )
    return derive(second_order, **ANGLES)


def explode_arrays(df: DataFrame, keep: Sequence[str], **arrays: str) -> DataFrame:
    """Explode equal-length arrays into one row per index, with one column per keyword argument."""
    return df.selectExpr(
        *keep,
        f"inline(arrays_zip({', '.join(arrays.values())})) AS ({', '.join(arrays)})",
    )


def explode_points(attempts: DataFrame) -> DataFrame:
    """Return one row per path point, with a contiguous index and the attempt's id, target and label."""
    attempt_cols = ("target_x", "target_y", "label")
    points = attempts.selectExpr(
        "traj_id", f"posexplode({PATH}) AS (seq, point)", *attempt_cols
    )
    return points.select(
        "traj_id", "seq", "point.x", "point.y", "point.t", *attempt_cols
    )


def step_deltas(attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Return the deltas, length and midpoint time of each step."""
    return explode_arrays(
        with_step_arrays(attempts, keep),
        keep,
        seq="seq",
        dx="CAST(dx AS array<bigint>)",
        dy="CAST(dy AS array<bigint>)",
        dt="CAST(dt AS array<bigint>)",
        dist="dist",
        t_mid="t_mid",
    )


def step_velocity(attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Return the speed ``v`` and velocity components ``vx`` and ``vy`` of each timed step."""
    return explode_arrays(
        with_motion(attempts, keep), keep, seq="timed_seq", v="v", vx="vx", vy="vy"
    )


def step_acceleration(
    attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the acceleration between consecutive timed steps where time advances."""
    steps = explode_arrays(
        with_motion(attempts, keep), keep, seq="paced_seq", a="a", ax="ax", ay="ay"
    )
    acceleration_exprs = (
        f"{zero_if_below(name)} AS {name}" for name in ("a", "ax", "ay")
    )
    return steps.selectExpr(*keep, "seq", *acceleration_exprs)


def step_heading(attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Return the heading of each moving step, in radians within (-pi, pi]; 0 is the positive x axis."""
    return explode_arrays(
        with_motion(attempts, keep), keep, seq="moving_seq", heading="heading"
    )


def step_turn(attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Return the signed angle between consecutive moving steps, in radians within (-pi, pi]."""
    return explode_arrays(
        with_motion(attempts, keep), keep, seq=drop_first("moving_seq"), turn="turn"
    )
