"""Segment paths into backward runs or strokes between pauses. Neither requires a shuffle."""

from pyspark.sql import DataFrame

from cursorsift.functions.arrays import bind, median, total, drop_first
from cursorsift.operators.columns import derive
from cursorsift.operators.motion import with_step_arrays

# A pause is a gap longer than this multiple of the median sampling interval.
PAUSE_FACTOR = 5


def _explode_segments(paths: DataFrame, segments: str, index_col: str) -> DataFrame:
    exploded = paths.selectExpr(
        "traj_id", f"posexplode({segments}) AS (position, segment)"
    )
    return exploded.selectExpr("traj_id", f"position + 1 AS {index_col}", "segment.*")


def backtrack_runs(attempts: DataFrame) -> DataFrame:
    """Return one row per maximal run of leftward steps, ignoring steps with no change in ``x``."""

    def find_boundaries(neighbor_idx: str) -> str:
        is_edge = f"s.dx < 0 AND (get(m, {neighbor_idx}).dx < 0) IS NOT TRUE"
        return bind(
            "m",
            "moves",
            f"array_compact(transform(m, (s, i) -> if({is_edge}, i, NULL)))",
        )

    steps = derive(with_step_arrays(attempts), x_after=drop_first("xs"))
    x_moves = derive(
        steps, moves="filter(arrays_zip(seq, dx, x_after), s -> s.dx != 0)"
    )
    run_bounds = derive(
        x_moves, starts=find_boundaries("i - 1"), stops=find_boundaries("i + 1")
    )
    run = """struct(
        m[i].seq AS start_seq,
        m[j].seq AS end_seq,
        bigint(j - i + 1) AS steps,
        bigint(m[i].x_after - m[i].dx - m[j].x_after) AS back_dist
    )"""
    runs = bind("m", "moves", f"zip_with(starts, stops, (i, j) -> {run})")
    return _explode_segments(run_bounds, runs, "run")


def stroke_segments(
    attempts: DataFrame, pause_factor: float = PAUSE_FACTOR
) -> DataFrame:
    """Return one row per stroke, exposing the stop-and-jump pattern of some bots.

    A path is split wherever ``dt`` exceeds ``pause_factor`` times the median of its positive ``dt``
    values. Every point belongs to exactly one stroke.
    """
    threshold = f"{float(pause_factor)!r}D * {median('filter(dt, e -> e > 0)')}"
    pauses = bind(
        "longest", threshold, "filter(arrays_zip(seq, dt), s -> s.dt > longest).seq"
    )
    paths = derive(with_step_arrays(attempts).where("size(path) > 0"), cuts=pauses)
    stroke = f"""struct(
        i AS start_seq,
        j - 1 AS end_seq,
        bigint(p.ts[j - 1] - p.ts[i]) AS duration,
        {total("sequence(i, j - 1)", "if(e > i, p.dist[e - 1], 0D)")} AS path_len,
        bigint(get(p.dt, i - 1)) AS pause_before
    )"""
    strokes = (
        f"zip_with(array(0) || cuts, cuts || array(size(path)), (i, j) -> {stroke})"
    )
    return _explode_segments(
        paths, bind("p", "struct(ts, dt, dist)", strokes), "stroke"
    )
