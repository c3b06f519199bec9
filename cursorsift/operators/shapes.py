"""Time-independent path geometry: arc-length resampling and Douglas-Peucker simplification."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cursorsift.functions.arrays import bind, zero_if_below, first, last, total
from cursorsift.functions.attempts import PATH
from cursorsift.operators.columns import derive
from cursorsift.operators.motion import ID_COLUMNS, with_step_arrays

SAMPLES = 32
CORNER_TOLERANCE = 15

# Within this extent, a squared distance times a squared length fits into 64 bits.
_NARROW_EXTENT = 2**15


def with_shape(
    attempts: DataFrame, keep: Sequence[str] = ID_COLUMNS, samples: int = SAMPLES
) -> DataFrame:
    """Return the start point (``x0``, ``y0``) and resampled ``shape`` of each non-empty path.

    The shape holds ``samples`` evenly spaced positions relative to the start point, which makes
    it translation invariant. Positions are interpolated in a single pass over the steps.
    """
    paths = with_step_arrays(attempts, keep).where("size(path) > 0")
    spacing = f"{total('dist')} / {samples - 1}"
    steps = derive(paths, x0=first("xs"), y0=first("ys"), spacing=spacing)

    step_fraction = "(k * p.spacing - walk.travelled) / length"
    position = f"""struct(
        p.xs[walk.step] - p.x0 + p.dx[walk.step] * ({step_fraction}) AS x,
        p.ys[walk.step] - p.y0 + p.dy[walk.step] * ({step_fraction}) AS y
    )"""
    last_index = f"least(int((walk.travelled + length) / p.spacing), {samples - 2})"
    merge_expr = f"""struct(
        walk.step + 1 AS step,
        walk.travelled + length AS travelled,
        if(length = 0 OR {last_index} < size(walk.found),
           walk.found,
           walk.found || transform(sequence(size(walk.found), {last_index}), k -> {position})
        ) AS found
    )"""
    empty_array = "CAST(array() AS array<struct<x:double,y:double>>)"
    end_point = f"struct({last('p.xs')} - p.x0 AS x, {last('p.ys')} - p.y0 AS y)"
    resample_expr = f"""aggregate(
        dist,
        struct(0 AS step, 0D AS travelled, {empty_array} AS found),
        (walk, length) -> {merge_expr},
        walk -> walk.found || array_repeat({end_point}, {samples} - size(walk.found))
    )"""
    shape = bind("p", "struct(xs, ys, dx, dy, x0, y0, spacing)", resample_expr)
    return steps.selectExpr(*keep, "x0", "y0", f"{shape} AS shape")


def resample_paths(attempts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Return ``samples`` rows per non-empty path, evenly spaced from its first to last point."""
    # posexplode_outer stops the optimizer from recomputing each shape for an emptiness filter.
    exploded = with_shape(attempts, samples=samples).selectExpr(
        "traj_id", "x0", "y0", "posexplode_outer(shape) AS (sample_no, offset)"
    )
    coords = (
        f"{zero_if_below(f'({axis}0 + offset.{axis})', below=1e-9)} AS {axis}"
        for axis in "xy"
    )
    return exploded.selectExpr("traj_id", "sample_no", *coords)


def _douglas_peucker(x, y, starts, ends, tolerance: int) -> np.ndarray:
    """Return the indices retained by breadth-first Douglas-Peucker on each span of ``x``, ``y``.

    Span ``i`` covers ``starts[i]..ends[i]``. Distances are squared and scaled by the squared chord
    length to keep them integers, so tie and tolerance comparisons are exact.
    """
    retained = [starts, ends]
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        counts = ends - starts - 1
        offsets = np.cumsum(counts) - counts
        span = np.repeat(np.arange(len(starts)), counts)
        inner = np.arange(len(span)) + (starts + 1 - offsets)[span]

        chord_x = x[ends] - x[starts]
        chord_y = y[ends] - y[starts]
        chord_sq = chord_x**2 + chord_y**2
        dx = x[inner] - x[starts][span]
        dy = y[inner] - y[starts][span]
        dot = dx * chord_x[span] + dy * chord_y[span]
        cross = dx * chord_y[span] - dy * chord_x[span]
        overshoot = np.maximum(np.maximum(-dot, dot - chord_sq[span]), 0)
        distance = np.where(chord_sq[span] > 0, cross**2 + overshoot**2, dx**2 + dy**2)

        max_dist = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == max_dist[span], inner, len(x)), offsets
        )
        split = max_dist > tolerance**2 * np.maximum(chord_sq, 1)
        retained.append(farthest[split])
        starts = np.append(starts[split], retained[-1])
        ends = np.append(retained[-1], ends[split])
    return np.concatenate(retained)


def _simplify_batch(batch: pa.RecordBatch, tolerance: int) -> pa.RecordBatch:
    paths = batch["path"]
    points = paths.flatten()
    x, y = (points.field(axis).to_numpy().astype(np.int64) for axis in "xy")
    sizes = paths.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1

    extents = [
        np.maximum.reduceat(v, starts) - np.minimum.reduceat(v, starts) for v in (x, y)
    ]
    may_overflow = np.maximum(np.maximum(*extents), tolerance) > _NARROW_EXTENT
    retained = _douglas_peucker(
        x, y, starts[~may_overflow], ends[~may_overflow], tolerance
    )
    if may_overflow.any():
        object_xy = x.astype(object), y.astype(object)
        retained = np.append(
            retained,
            _douglas_peucker(
                *object_xy, starts[may_overflow], ends[may_overflow], tolerance
            ),
        )

    retained = np.unique(retained)
    path_indices = np.searchsorted(ends, retained)
    seq = pa.array(retained - starts[path_indices], pa.int32())
    columns = [
        batch["traj_id"].take(path_indices),
        seq,
        *points.take(retained).flatten(),
    ]
    return pa.RecordBatch.from_arrays(columns, ["traj_id", "seq", "x", "y", "t"])


def simplify_paths(attempts: DataFrame, tolerance: int = CORNER_TOLERANCE) -> DataFrame:
    """Simplify each path so that every dropped point is within ``tolerance`` of the result.

    Douglas-Peucker is recursive and has no SQL equivalent, so it runs in NumPy per Arrow batch.
    """

    def simplify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _simplify_batch(batch, tolerance) for batch in batches if batch.num_rows
        )

    paths = attempts.selectExpr("traj_id", f"{PATH} AS path").where("size(path) > 0")
    return paths.mapInArrow(simplify, "traj_id bigint, seq int, x int, y int, t bigint")
