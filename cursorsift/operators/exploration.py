"""Plot-ready summaries of human and machine movement, computed directly from paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cursorsift.functions.arrays import any_adjacent_pair, last, drop_first
from cursorsift.functions.attempts import ID_HASH, LABEL_CLASS, PATH
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.motion import step_velocity, explode_arrays, with_motion
from cursorsift.operators.ordering import (
    median_of_totals,
    with_running_totals,
    value_distribution,
)
from cursorsift.operators.skew import salted_join
from cursorsift.schema import HUMAN
from cursorsift.sources.storage import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _with_label_class(attempts: DataFrame) -> DataFrame:
    return derive(attempts, label_class=LABEL_CLASS)


def dataset_profile(attempts: DataFrame) -> DataFrame:
    """Compute size and data quality statistics per dataset and class."""
    attempt_stats = derive(
        derive(_with_label_class(attempts), ts=f"({PATH}).t"),
        n_points="bigint(size(ts))",
        freezes=any_adjacent_pair("ts", "later = earlier"),
        reverses=any_adjacent_pair("ts", "later < earlier"),
    )
    return summarize(
        attempt_stats,
        ["dataset", "label_class"],
        attempts="count(*)",
        points="sum(n_points)",
        min_points="min(n_points)",
        max_points="max(n_points)",
        stepless="count_if(n_points < 2)",
        with_zero_dt="count_if(freezes)",
        with_time_reversal="count_if(reverses)",
        without_target="count_if(target_x IS NULL OR target_y IS NULL)",
    )


def point_density_grid(
    attempts: DataFrame, cell_width: int = 50, cell_height: int = 25
) -> DataFrame:
    """Count points and distinct attempts per class and screen grid cell.

    Cells are sorted within each path and the last point in each cell is flagged, so the exact
    distinct count is a plain sum and no ids are shuffled.
    """
    cell_expr = (
        f"struct(floor(p.x / {cell_width}) AS gx, floor(p.y / {cell_height}) AS gy)"
    )
    paths = derive(
        _with_label_class(attempts),
        cells=f"sort_array(transform({PATH}, p -> {cell_expr}))",
    )
    points = explode_arrays(
        paths, ["label_class"], cell="cells", next_cell=drop_first("cells")
    )
    return summarize(
        points.selectExpr(
            "label_class", "cell.*", "NOT cell <=> next_cell AS last_in_cell"
        ),
        ["label_class", "gx", "gy"],
        points="count(*)",
        attempts="count_if(last_in_cell)",
    )


def speed_profile_by_class(attempts: DataFrame, n_phases: int = 20) -> DataFrame:
    """Compute the mean and exact median speed per class in each phase of an attempt's duration.

    Attempts are weighted equally within a phase, regardless of how many steps they have in it.
    """
    motion = derive(
        with_motion(_with_label_class(attempts), ["traj_id", "label_class"]),
        t_least="array_min(ts)",
        t_range="array_max(ts) - array_min(ts)",
    )
    steps = explode_arrays(
        motion, ["traj_id", "label_class", "t_least", "t_range"], v="v", m="timed_mid"
    )
    # Midpoints are multiples of 0.5, so doubling both operands allows exact integer division.
    phase_expr = f"int({n_phases} * bigint(2 * (m - t_least)) div bigint(2 * t_range))"
    group_cols = ["label_class", "phase"]
    speeds = summarize(
        derive(steps, phase=phase_expr), ["traj_id", *group_cols], speed="avg(v)"
    )
    return summarize(
        value_distribution(speeds, group_cols, "speed"),
        group_cols,
        attempts="sum(n)",
        mean_speed="sum(n * speed) / sum(n)",
        median_speed=median_of_totals("speed", "n"),
    )


def approx_speed_quantiles(
    attempts: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate step speed percentiles per dataset and class, with rank error at most ``1 / accuracy``."""
    group_cols = ["dataset", "label_class"]
    probabilities = ", ".join(f"{pct} / 100" for pct in percentiles)
    quantiles = summarize(
        step_velocity(_with_label_class(attempts), group_cols),
        group_cols,
        steps="count(*)",
        speeds=f"approx_percentile(v, array({probabilities}), {accuracy})",
    )
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    exploded = explode_arrays(
        quantiles, [*group_cols, "steps"], pct=percentiles_expr, speed="speeds"
    )
    return exploded.select(*group_cols, "pct", "steps", "speed")


def target_landing_rank(attempts: DataFrame) -> DataFrame:
    """Rank each attempt's final x offset against the human attempts with the same target.

    Human attempts are counted per offset, and each count row sorts just before the attempts with
    that offset. A running total then gives each attempt's rank, even for heavily skewed targets.
    """
    target_cols = ["target_x", "target_y"]
    end_offsets = attempts.selectExpr(
        "traj_id", "label", *target_cols, f"{last(f'({PATH})')}.x - target_x AS end_dx"
    )
    valid_offsets = materialize(end_offsets).where(
        "end_dx IS NOT NULL AND target_y IS NOT NULL"
    )
    human_counts = summarize(
        valid_offsets.where(f"label = {HUMAN}"), [*target_cols, "end_dx"], n="count(*)"
    )
    combined = valid_offsets.selectExpr(
        *target_cols, "end_dx", "traj_id", "0L AS n"
    ).unionByName(human_counts, allowMissingColumns=True)
    ranked = materialize(
        with_running_totals(combined, target_cols, ["end_dx", "traj_id"], ["n"])
    )

    medians = summarize(
        ranked.where("n > 0"), target_cols, peer_median=median_of_totals("end_dx", "n")
    )
    return salted_join(
        ranked.where("n = 0"), medians, target_cols, "traj_id", "left"
    ).selectExpr(
        "traj_id",
        "end_dx",
        "n_total AS peers",
        "peer_median",
        "try_divide(n_so_far, n_total) AS peer_share",
    )


def plot_sample(attempts: DataFrame, sample_size: int = 25) -> DataFrame:
    """Return a deterministic sample of ``sample_size`` complete paths per dataset and class.

    Spark applies the limit within each task first, so only a few paths per task are shuffled.
    """
    paths = derive(_with_label_class(attempts), path=PATH).where("size(path) > 0")
    row_number_expr = f"row_number() OVER (PARTITION BY dataset, label_class ORDER BY {ID_HASH}, traj_id)"
    numbered = paths.selectExpr(
        "dataset",
        "label_class",
        f"{row_number_expr} AS sample_no",
        "traj_id",
        "path AS points",
    )
    return numbered.where(f"sample_no <= {sample_size}")
