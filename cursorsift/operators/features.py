"""The feature catalogue: 61 numeric features per attempt in seven families.

Means are unweighted and standard deviations use the population formula. For an empty series,
counts and sums are 0 and every other statistic is null. No feature is NaN or infinite.

Extraction is a chain of projections. It needs no shuffle or Python UDF, supports streaming, and
computes only the series that the requested features use. Jobs that need most features for many
attempts can compute the series and their aggregates on Arrow batches, with identical results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cursorsift.functions.arrays import (
    NOISE_TOLERANCE,
    bind,
    count_equal,
    count_adjacent_pairs,
    count_where,
    zero_if_below,
    first,
    last,
    mean,
    median,
    std,
    total,
)
from cursorsift.operators.columns import derive
from cursorsift.operators.motion import ANGLES, with_coordinates, with_motion
from cursorsift.operators.motion_batches import measure_motion

ID_AND_LABEL = ("traj_id", "label")


def _count_reversals(deltas: str) -> str:
    return bind(
        "moves",
        f"array_remove({deltas}, 0D)",
        count_adjacent_pairs("moves", "earlier * later < 0"),
    )


def _net_change(values: str) -> str:
    return f"({last(values)} - {first(values)})"


_AVERAGED_SERIES = ("xs", "ys", "v", "vx", "vy", "a", "ax", "ay")
_MEAN_DT = f"try_divide({_net_change('ts')}, n_steps)"
_STARTS_BACKWARD = f"coalesce({first('array_remove(dx, 0D)')} < 0, false)"
_STRAIGHT_LINE_DISTANCE = f"hypot({_net_change('xs')}, {_net_change('ys')})"


def _with_series_stats(
    attempts: DataFrame, keep: Sequence[str], batched: bool
) -> DataFrame:
    """Compute each path's motion series and the statistics that require a pass over a series."""
    if batched:
        paths = derive(with_coordinates(attempts, keep), mean_dt=_MEAN_DT)
        motion = paths.withColumn(
            "_motion", measure_motion("xs", "ys", "ts", "mean_dt")
        )
        return derive(motion.select("*", "_motion.*"), **ANGLES)
    mean_exprs = {f"mean_{series}": mean(series) for series in _AVERAGED_SERIES}
    return derive(
        derive(with_motion(attempts, keep), mean_dt=_MEAN_DT, **mean_exprs),
        backward="filter(dx, e -> e < 0)",
        x_flips=_count_reversals("dx"),
        y_flips=_count_reversals("dy"),
        travelled=total("dist"),
        mean_abs_a=mean("a", "abs(e)"),
        n_speedups=count_where("a", f"e > {NOISE_TOLERANCE}D"),
        n_sharp=count_where("dot_product", "e < 0"),
        **{
            f"std_{series}": std(series, f"mean_{series}")
            for series in (*_AVERAGED_SERIES, "dt")
        },
    )


_CATALOGUE = {
    "backtrack": {
        "has_backtrack": "bigint(size(backward) > 0)",
        "back_steps": "bigint(size(backward))",
        "back_ratio": "try_divide(size(backward), n_steps)",
        "back_dist": f"abs({total('backward')})",
        # Leftward and rightward runs alternate, and there are x_flips + 1 runs in total.
        "back_runs": f"(x_flips + 1 + int({_STARTS_BACKWARD})) div 2",
        "x_reversals": "x_flips",
        "y_reversals": "y_flips",
        "overshoot_x": f"array_max(xs) - {last('xs')}",
    },
    "position": {
        "n_points": "bigint(size(xs))",
        "x_first": first("xs"),
        "x_last": last("xs"),
        "x_min": "array_min(xs)",
        "x_max": "array_max(xs)",
        "x_mean": "mean_xs",
        "x_std": "std_xs",
        "y_first": first("ys"),
        "y_last": last("ys"),
        "y_min": "array_min(ys)",
        "y_max": "array_max(ys)",
        "y_mean": "mean_ys",
        "y_std": "std_ys",
        "y_distinct": "bigint(size(array_distinct(ys)))",
        "path_len": "travelled",
        "displacement": _STRAIGHT_LINE_DISTANCE,
        "straightness": f"try_divide({_STRAIGHT_LINE_DISTANCE}, travelled)",
    },
    "target": {
        "end_dx_target": f"{last('xs')} - target_x",
        "end_dist_target": f"hypot({last('xs')} - target_x, {last('ys')} - target_y)",
        "min_abs_dx_target": bind(
            "goal", "target_x", "array_min(transform(xs, e -> abs(e - goal)))"
        ),
        "past_target_ratio": bind(
            "goal",
            "target_x",
            f"if(goal IS NULL, NULL, try_divide({count_where('xs', 'e > goal')}, size(xs)))",
        ),
    },
    "timing": {
        "t_first": first("ts"),
        "duration": _net_change("ts"),
        "dt_mean": "mean_dt",
        "dt_std": "std_dt",
        "dt_max": "array_max(dt)",
        "zero_dt_ratio": f"try_divide({count_equal('dt', '0D')}, n_steps)",
    },
    "speed": {
        "v_mean": "mean_v",
        "v_std": "std_v",
        "v_max": "array_max(v)",
        "v_median": median("v"),
        "v_first": first("v"),
        "v_last": last("v"),
        "vx_mean": "mean_vx",
        "vx_std": "std_vx",
        "vy_mean": "mean_vy",
        "vy_std": "std_vy",
        "still_ratio": f"try_divide({count_equal('dist', '0D')}, n_steps)",
    },
    "acceleration": {
        "a_mean": "mean_a",
        "a_std": "std_a",
        "a_min": "array_min(a)",
        "a_max": "array_max(a)",
        "a_abs_mean": "mean_abs_a",
        "a_pos_ratio": "try_divide(n_speedups, size(a))",
        "ax_std": "std_ax",
        "ay_std": "std_ay",
    },
    "angle": {
        "heading_abs_mean": mean("heading", "abs(e)"),
        "heading_resultant": f"hypot({mean('heading', 'cos(e)')}, {mean('heading', 'sin(e)')})",
        "horizontal_ratio": f"try_divide({count_equal('moving_dy', '0D')}, size(moving_dy))",
        "turn_abs_mean": mean("turn", "abs(e)"),
        "turn_abs_max": "greatest(abs(array_min(turn)), abs(array_max(turn)))",
        "turn_std": std("turn"),
        "sharp_turns": "n_sharp",
    },
}

FAMILIES = {family: tuple(features) for family, features in _CATALOGUE.items()}
FAMILY_OF = {name: family for family, names in FAMILIES.items() for name in names}

# Input features for the gradient-boosted model.
FEATURES_61 = tuple(FAMILY_OF)

# Absolute positions and times, target offsets, single-step speeds and redundant counts.
_CONTEXT_FEATURES = {
    *(
        f"{axis}_{stat}"
        for axis in "xy"
        for stat in ("first", "last", "min", "max", "mean")
    ),
    "t_first",
    *FAMILIES["target"],
    "v_first",
    "v_last",
    "has_backtrack",
    "back_steps",
}

# Input features for the random forest. All are translation-invariant and independent of the target.
FEATURES_42 = tuple(name for name in FEATURES_61 if name not in _CONTEXT_FEATURES)


def extract_features(
    attempts: DataFrame,
    feature_names: Sequence[str] = FEATURES_61,
    keep: Sequence[str] = ID_AND_LABEL,
    batched: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns and requested features for each attempt, including empty paths.

    ``attempts`` requires ``points``, plus ``target_x`` and ``target_y`` for the target family.
    ``batched`` uses Python workers and computes all series, but is much faster for many features.
    """
    unknown = [name for name in feature_names if name not in FAMILY_OF]
    if unknown:
        raise ValueError(f"unknown features: {', '.join(unknown)}")
    target_features = [name for name in feature_names if FAMILY_OF[name] == "target"]
    input_cols = dict.fromkeys(
        [*keep, "target_x", "target_y"] if target_features else keep
    )

    series = _with_series_stats(attempts, list(input_cols), batched)
    feature_exprs = (
        f"{_CATALOGUE[FAMILY_OF[name]][name]} AS {name}" for name in feature_names
    )
    raw_features = series.selectExpr(*keep, *feature_exprs)

    noisy_cols = {
        name for name, dtype in raw_features.dtypes if dtype == "double"
    }.difference(target_features)
    fields = ", ".join(
        f"{zero_if_below(name)} AS {name}" if name in noisy_cols else name
        for name in feature_names
    )
    # The inline() generator blocks predicate pushdown on feature columns, which would recompute
    # every series once per reference. Filters on the keep columns are still pushed to the scan.
    return raw_features.selectExpr(*keep, f"inline(array(struct({fields})))")


def feature_columns(features: DataFrame) -> list[str]:
    """Return the column names that appear in the feature catalogue."""
    return [name for name in features.columns if name in FAMILY_OF]


def zero_filled_array(feature_names: Sequence[str]) -> str:
    """Build a SQL expression that packs features into an array of doubles, filling nulls with 0."""
    return (
        f"array({', '.join(f'coalesce(double({name}), 0D)' for name in feature_names)})"
    )


def assemble_vector(
    features: DataFrame, keep: Sequence[str] = ID_AND_LABEL
) -> DataFrame:
    """Assemble both model inputs as zero-filled arrays in name order, and count the filled nulls."""
    null_checks = ", ".join(f"{name} IS NULL" for name in FEATURES_61)
    return features.selectExpr(
        *keep,
        f"{zero_filled_array(sorted(FEATURES_61))} AS features_61",
        f"{zero_filled_array(sorted(FEATURES_42))} AS features_42",
        f"size(array_remove(array({null_checks}), false)) AS n_filled",
    )


def unpivot_features(
    features: DataFrame, feature_names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot a feature table to long format: the ``keep`` columns, ``feature`` and ``value``."""
    structs = ", ".join(
        f"struct('{name}' AS feature, double({name}) AS value)"
        for name in feature_names
    )
    return features.selectExpr(*keep, f"inline(array({structs}))")
