"""The feature queries in DuckDB SQL."""

from collections.abc import Sequence

from cursorsift.operators.features import FAMILIES, FEATURES_42, FEATURES_61
from cursorsift.plans.shared_sql import (
    STEPS,
    build_points_cte,
    build_query,
    snap_to_zero,
)


def _moments_sql(*columns: str) -> str:
    return ", ".join(
        f"{snap_to_zero(f'avg({name})')} AS {name}_mean, {snap_to_zero(f'stddev_pop({name})')} AS {name}_std"
        for name in columns
    )


def _extremes_sql(*columns: str) -> str:
    return ", ".join(
        f"""arg_min({name}, seq)::DOUBLE AS {name}_first, min({name})::DOUBLE AS {name}_min,
            arg_max({name}, seq)::DOUBLE AS {name}_last, max({name})::DOUBLE AS {name}_max"""
        for name in columns
    )


def build_features_cte(source: str) -> str:
    """Build the ``features`` CTE: id, dataset, label and 61 features per attempt in ``source``."""
    zero_fill_cols = (
        *(
            "n_points",
            "y_distinct",
            "path_len",
            "has_backtrack",
            "back_steps",
            "back_dist",
        ),
        *("back_runs", "x_reversals", "y_reversals", "sharp_turns"),
    )
    columns = (
        f"coalesce({n}, 0) AS {n}" if n in zero_fill_cols else n for n in FEATURES_61
    )
    return f"""{build_points_cte(source)}, {STEPS},
    of_points AS (
        SELECT traj_id, count(*) AS n_points, count(DISTINCT y) AS y_distinct,
               {_extremes_sql("x", "y", "t")}, {_moments_sql("x", "y")},
               min(abs(x - target_x)) AS min_abs_dx_target,
               avg((x > target_x)::INT) AS past_target_ratio
        FROM pts JOIN {source} USING (traj_id) GROUP BY traj_id
    ),
    of_steps AS (
        SELECT traj_id, sum(dist) AS path_len, max((dx < 0)::BIGINT) AS has_backtrack,
               count(*) FILTER (dx < 0) AS back_steps, avg((dx < 0)::INT) AS back_ratio,
               sum(greatest(-dx, 0))::DOUBLE AS back_dist, {_moments_sql("dt")},
               max(dt)::DOUBLE AS dt_max, avg((dt = 0)::INT) AS zero_dt_ratio,
               avg((dist = 0)::INT) AS still_ratio
        FROM steps GROUP BY traj_id
    ),
    of_x_moves AS (
        SELECT traj_id, count(*) FILTER (sign(dx) != sign(previous)) AS x_reversals,
               count(*) FILTER (dx < 0 AND coalesce(previous, 1) > 0) AS back_runs
        FROM x_moves GROUP BY traj_id
    ),
    of_y_moves AS (
        SELECT traj_id, count(*) FILTER (sign(dy) != sign(previous)) AS y_reversals
        FROM y_moves GROUP BY traj_id
    ),
    of_velocities AS (
        SELECT traj_id, {_moments_sql("v", "vx", "vy")}, {_extremes_sql("v")}, median(v) AS v_median
        FROM velocities GROUP BY traj_id
    ),
    of_accelerations AS (
        SELECT traj_id, {_moments_sql("a", "ax", "ay")}, {snap_to_zero("min(a)")} AS a_min,
               {snap_to_zero("max(a)")} AS a_max, {snap_to_zero("avg(abs(a))")} AS a_abs_mean,
               avg((a > 1e-12)::INT) AS a_pos_ratio
        FROM accelerations GROUP BY traj_id
    ),
    of_moves AS (
        SELECT traj_id, avg(abs(heading)) AS heading_abs_mean,
               {snap_to_zero("sqrt(avg(cos(heading)) ** 2 + avg(sin(heading)) ** 2)")} AS heading_resultant,
               avg((dy = 0)::INT) AS horizontal_ratio, avg(abs(turn)) AS turn_abs_mean,
               max(abs(turn)) AS turn_abs_max, {_moments_sql("turn")},
               count(*) FILTER (dot < 0) AS sharp_turns
        FROM moves GROUP BY traj_id
    ),
    combined AS (
        SELECT *, x_max - x_last AS overshoot_x, t_last - t_first AS duration,
               sqrt((x_last - x_first) ** 2 + (y_last - y_first) ** 2) AS displacement,
               displacement / nullif(path_len, 0) AS straightness,
               x_last - target_x AS end_dx_target,
               sqrt((x_last - target_x) ** 2 + (y_last - target_y) ** 2) AS end_dist_target
        FROM {source}
        LEFT JOIN of_points USING (traj_id) LEFT JOIN of_steps USING (traj_id)
        LEFT JOIN of_x_moves USING (traj_id) LEFT JOIN of_y_moves USING (traj_id)
        LEFT JOIN of_velocities USING (traj_id) LEFT JOIN of_accelerations USING (traj_id)
        LEFT JOIN of_moves USING (traj_id)
    ),
    features AS (SELECT traj_id, dataset, label, {", ".join(columns)} FROM combined)"""


FEATURES = build_features_cte("attempts")


def _build_feature_query(names: Sequence[str]) -> str:
    return build_query(
        FEATURES, f"SELECT traj_id, label, {', '.join(names)} FROM features"
    )


def _vector(names: Sequence[str]) -> str:
    return f"[{', '.join(f'coalesce({name}, 0)::DOUBLE' for name in sorted(names))}]"


BACKTRACK_FEATURES = _build_feature_query(FAMILIES["backtrack"])
POSITION_FEATURES = _build_feature_query(FAMILIES["position"])
TARGET_FEATURES = _build_feature_query(FAMILIES["target"])
TIMING_FEATURES = _build_feature_query(FAMILIES["timing"])
SPEED_FEATURES = _build_feature_query(FAMILIES["speed"])
ACCELERATION_FEATURES = _build_feature_query(FAMILIES["acceleration"])
ANGLE_FEATURES = _build_feature_query(FAMILIES["angle"])
FEATURE_SET_61 = _build_feature_query(FEATURES_61)
FEATURE_SET_42 = _build_feature_query(FEATURES_42)

ASSEMBLE_VECTOR = build_query(
    FEATURES,
    f"""SELECT traj_id, label, {_vector(FEATURES_61)} AS features_61,
               {_vector(FEATURES_42)} AS features_42,
               (61 - list_count([{", ".join(FEATURES_61)}]))::INT AS n_filled
        FROM features""",
)
