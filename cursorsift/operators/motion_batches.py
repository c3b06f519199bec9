"""Vectorized implementation of the ``with_motion`` calculations on Arrow batches.

Spark interprets array lambdas element by element. This module runs the same operations in the same
order over whole columns, so the results are bit-identical. Angles are still computed in Spark,
because libraries round them differently.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from cursorsift.functions.arrays import NOISE_TOLERANCE

# Small enough for a chunk's series to fit in the CPU cache.
_PATHS_PER_CHUNK = 256


class _Series(NamedTuple):
    """Flattened ``values`` of ``n_paths`` paths; ``path`` holds each value's path index."""

    values: np.ndarray
    path: np.ndarray
    n_paths: int

    @classmethod
    def of(cls, lists: pa.Array) -> "_Series":
        path_idx = np.repeat(np.arange(len(lists)), lists.value_lengths())
        return cls(lists.flatten().to_numpy(), path_idx, len(lists))

    def holding(self, values: np.ndarray) -> "_Series":
        return self._replace(values=values)

    def where(self, mask: np.ndarray) -> "_Series":
        return self._replace(values=self.values[mask], path=self.path[mask])

    def pairs(self) -> tuple[np.ndarray, "_Series"]:
        """Return the previous and current values of each consecutive pair within a path."""
        same_path = self.path[1:] == self.path[:-1]
        current = self._replace(values=self.values[1:], path=self.path[1:])
        return self.values[:-1][same_path], current.where(same_path)

    def differences(self) -> "_Series":
        previous, current = self.pairs()
        return current.holding(current.values - previous)

    def rates(self, intervals: "_Series") -> "_Series":
        deltas = self.where(intervals.values > 0)
        return deltas.holding(deltas.values / intervals.values[intervals.values > 0])

    def count(self, selector: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.diff(
            np.searchsorted(self.path[selector], np.arange(self.n_paths + 1))
        )

    def total(self) -> np.ndarray:
        """Sum each path left to right; ``np.sum`` and ``reduceat`` do not guarantee that order."""
        return np.bincount(self.path, self.values, self.n_paths).astype(float)

    def mean(self) -> np.ndarray:
        return self.total() / np.where((counts := self.count()) > 0, counts, np.nan)

    def changes(self) -> np.ndarray:
        changed = (self.values[1:] != self.values[:-1]) & (
            self.path[1:] == self.path[:-1]
        )
        return self.count(np.flatnonzero(changed))

    def std(self, means: np.ndarray) -> np.ndarray:
        squared_deviations = self.holding(np.square(self.values - means[self.path]))
        return np.sqrt(squared_deviations.mean()) * (self.changes() > 0)

    def reversals(self) -> np.ndarray:
        return self.holding(self.values < 0).where(self.values != 0).changes()

    def lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.append(0, self.count().cumsum()), self.values
        )


def _cross_and_dot_products(dx: _Series, dy: _Series) -> tuple[_Series, _Series]:
    """Return cross and dot products of consecutive steps, raising on overflow as Spark does."""
    (dx0, dx1), (dy0, dy1) = (
        d.holding(d.values.astype(np.int64)).pairs() for d in (dx, dy)
    )
    multiply = pc.multiply_checked
    cross = pc.subtract_checked(multiply(dx0, dy1.values), multiply(dy0, dx1.values))
    dot = pc.add_checked(multiply(dx0, dx1.values), multiply(dy0, dy1.values))
    return dx1.holding(cross.to_numpy()), dx1.holding(dot.to_numpy())


def _measure_motion_batch(
    x: pa.Array, y: pa.Array, t: pa.Array, mean_dt: pa.Array
) -> pa.Array:
    xs, ys, ts = map(_Series.of, (x, y, t))
    dx = xs.differences()
    dy = ys.differences()
    dt = ts.differences()
    dist = dx.holding(np.sqrt(dx.values * dx.values + dy.values * dy.values))
    prev_t, curr_t = ts.pairs()
    midpoint_dt = (
        curr_t.holding((prev_t + curr_t.values) * 0.5)
        .where(dt.values > 0)
        .differences()
    )
    v, vx, vy = (deltas.rates(dt) for deltas in (dist, dx, dy))
    a, ax, ay = (speeds.differences().rates(midpoint_dt) for speeds in (v, vx, vy))
    moving_dx = dx.where(dist.values > 0)
    moving_dy = dy.where(dist.values > 0)
    cross, dot = _cross_and_dot_products(moving_dx, moving_dy)

    series = {
        "dx": dx,
        "dt": dt,
        "dist": dist,
        "v": v,
        "a": a,
        "backward": dx.where(dx.values < 0),
    }
    series.update(
        moving_dx=moving_dx, moving_dy=moving_dy, cross_product=cross, dot_product=dot
    )
    stats = {
        "x_flips": dx.reversals(),
        "y_flips": dy.reversals(),
        "travelled": dist.total(),
        "std_dt": dt.std(mean_dt.to_numpy(zero_copy_only=False)),
        "mean_abs_a": a.holding(np.abs(a.values)).mean(),
        "n_speedups": a.count(a.values > NOISE_TOLERANCE),
        "n_sharp": dot.count(dot.values < 0),
    }
    for name, metric in dict(
        xs=xs, ys=ys, v=v, vx=vx, vy=vy, a=a, ax=ax, ay=ay
    ).items():
        stats[f"mean_{name}"] = metric.mean()
        stats[f"std_{name}"] = metric.std(stats[f"mean_{name}"])
    columns = [metric.lists() for metric in series.values()]
    columns += [pa.array(values, mask=np.isnan(values)) for values in stats.values()]
    return pa.StructArray.from_arrays(columns, [*series, *stats])


def measure_motion(xs: str, ys: str, ts: str, mean_dt: str) -> Column:
    """Compute a struct of motion series and aggregates (feature inputs) from path coordinates."""
    empty_paths = pa.array([], pa.list_(pa.float64()))
    schema = _measure_motion_batch(
        empty_paths, empty_paths, empty_paths, empty_paths.values
    ).type

    @arrow_udf(from_arrow_type(schema))
    def motion(x: pa.Array, y: pa.Array, t: pa.Array, avg_dt: pa.Array) -> pa.Array:
        chunks = (
            slice(i, i + _PATHS_PER_CHUNK)
            for i in range(0, len(x) or 1, _PATHS_PER_CHUNK)
        )
        return pa.concat_arrays(
            [_measure_motion_batch(x[c], y[c], t[c], avg_dt[c]) for c in chunks]
        )

    return motion(xs, ys, ts, mean_dt)
