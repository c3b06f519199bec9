"""The exploration queries in DuckDB SQL."""

from cursorsift.operators.features import FEATURES_61
from cursorsift.plans.features_sql import FEATURES, build_features_cte
from cursorsift.plans.shared_sql import (
    CHECKED_LINES,
    ID_HASH,
    LABEL_CLASS,
    POINTS,
    STEPS,
    f_score,
    build_query,
    snap_to_zero,
)

_FEATURE_VALUES = f"""{FEATURES},
long AS (
    SELECT traj_id, dataset, label, unnest({list(FEATURES_61)}) AS feature,
           unnest([{", ".join(FEATURES_61)}]::DOUBLE[]) AS value
    FROM features
)"""

EXPLORE_TRAINING_SET = build_query(
    CHECKED_LINES,
    "training AS (SELECT * FROM records WHERE dataset = 'train')",
    build_features_cte("training"),
    """SELECT label, count(*) AS attempts, sum(n_points)::BIGINT AS points,
              sum(has_backtrack)::BIGINT AS backtracking, avg(has_backtrack) AS backtrack_share,
              avg(y_std) AS mean_y_std, avg(end_dx_target) AS mean_end_dx_target,
              avg(duration) AS mean_duration, avg(v_mean) AS mean_v_mean, avg(v_std) AS mean_v_std,
              avg(a_abs_mean) AS mean_a_abs_mean, avg(turn_abs_mean) AS mean_turn_abs_mean
       FROM features GROUP BY label""",
)

DATASET_PROFILE = build_query(
    POINTS,
    STEPS,
    """sizes AS (
        SELECT traj_id, count(seq) AS n FROM attempts LEFT JOIN pts USING (traj_id) GROUP BY ALL
    )""",
    f"""SELECT dataset, {LABEL_CLASS} AS label_class, count(*) AS attempts,
               sum(n)::BIGINT AS points, min(n) AS min_points, max(n) AS max_points,
               count(*) FILTER (n < 2) AS stepless, count(*) FILTER (freezes) AS with_zero_dt,
               count(*) FILTER (reverses) AS with_time_reversal,
               count(*) FILTER (target_x IS NULL OR target_y IS NULL) AS without_target
        FROM attempts JOIN sizes USING (traj_id)
        LEFT JOIN (SELECT traj_id, bool_or(dt = 0) AS freezes, bool_or(dt < 0) AS reverses
                   FROM steps GROUP BY ALL) USING (traj_id)
        GROUP BY ALL""",
)

POINT_DENSITY_GRID = build_query(
    POINTS,
    f"""SELECT {LABEL_CLASS} AS label_class, floor(x / 50)::BIGINT AS gx,
               floor(y / 25)::BIGINT AS gy, count(*) AS points, count(DISTINCT traj_id) AS attempts
        FROM pts JOIN attempts USING (traj_id) GROUP BY ALL""",
)

SPEED_PROFILE_BY_CLASS = build_query(
    POINTS,
    STEPS,
    """phases AS (
        SELECT traj_id, floor(20 * (t_mid - low) / (high - low))::INT AS phase, avg(v) AS speed
        FROM velocities
        JOIN (SELECT traj_id, min(t) AS low, max(t) AS high FROM pts GROUP BY ALL) USING (traj_id)
        GROUP BY ALL
    )""",
    f"""SELECT {LABEL_CLASS} AS label_class, phase, count(*) AS attempts,
               avg(speed) AS mean_speed, median(speed) AS median_speed
        FROM phases JOIN attempts USING (traj_id) GROUP BY ALL""",
)

TARGET_LANDING_RANK = build_query(
    POINTS,
    """landings AS (
        SELECT traj_id, target_x, target_y, last_x - target_x AS end_dx,
               if(label = 1, end_dx, NULL) AS human_dx
        FROM attempts
        JOIN (SELECT traj_id, arg_max(x, seq) AS last_x FROM pts GROUP BY ALL) USING (traj_id)
        WHERE target_x IS NOT NULL AND target_y IS NOT NULL
    )""",
    """SELECT traj_id, end_dx, count(human_dx) OVER same AS peers,
              median(human_dx) OVER same AS peer_median,
              count(human_dx) OVER (same ORDER BY end_dx) / nullif(peers, 0) AS peer_share
       FROM landings WINDOW same AS (PARTITION BY target_x, target_y)""",
)

PLOT_SAMPLE = build_query(
    POINTS,
    f"""SELECT dataset, label_class,
               row_number() OVER (
                   PARTITION BY dataset, label_class ORDER BY {ID_HASH}, traj_id)::INT AS sample_no,
               traj_id, points
        FROM (SELECT traj_id, dataset, {LABEL_CLASS} AS label_class FROM attempts)
        JOIN (SELECT traj_id, list(struct_pack(x, y, t) ORDER BY seq) AS points
              FROM pts GROUP BY ALL) USING (traj_id)
        QUALIFY sample_no <= 25""",
)

CLASS_FEATURE_SUMMARY = build_query(
    _FEATURE_VALUES,
    f"""SELECT feature, label, count(value) AS n, {snap_to_zero("avg(value)")} AS mean_value,
               {snap_to_zero("stddev_pop(value)")} AS std_value, min(value) AS min_value,
               max(value) AS max_value
        FROM long WHERE label IN (0, 1) GROUP BY ALL""",
)

FEATURE_HISTOGRAM = build_query(
    _FEATURE_VALUES,
    """widths(feature, width) AS (
        VALUES ('back_dist', 25), ('n_points', 10), ('y_distinct', 1), ('end_dx_target', 25),
               ('duration', 500), ('v_max', 0.25), ('a_pos_ratio', 0.125), ('turn_abs_max', 0.25)
    )""",
    f"""SELECT *, n / sum(n) OVER (PARTITION BY feature, label_class) AS share
        FROM (SELECT feature, {LABEL_CLASS} AS label_class, floor(value / width)::BIGINT AS bin,
                     count(*) AS n
              FROM long JOIN widths USING (feature) WHERE value IS NOT NULL GROUP BY ALL)""",
)

FEATURE_SEPARATION = build_query(
    _FEATURE_VALUES,
    """ranked AS (
        SELECT feature, label, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
               sum(1 - label) OVER (PARTITION BY feature) AS all_machines,
               sum(1 - label) OVER up AS low_tp, sum(label) OVER up AS low_fp,
               sum(1 - label) OVER down AS high_tp, sum(label) OVER down AS high_fp
        FROM long WHERE label IN (0, 1) AND value IS NOT NULL
        WINDOW up AS (PARTITION BY feature ORDER BY round(value, 6)),
               down AS (PARTITION BY feature ORDER BY round(value, 6) DESC)
    )""",
    f"""SELECT feature, count(*) FILTER (label = 1) AS humans,
               count(*) FILTER (label = 0) AS machines,
               (sum(label * mid_rank) - humans * (humans + 1) / 2) / nullif(humans * machines, 0)
                   AS auc,
               if(humans * machines = 0, NULL, greatest(
                   max({f_score("low_tp", "low_fp", "all_machines - low_tp")}),
                   max({f_score("high_tp", "high_fp", "all_machines - high_tp")}))) AS best_score
        FROM (SELECT unnest({list(FEATURES_61)}) AS feature) LEFT JOIN ranked USING (feature)
        GROUP BY feature""",
)

FEATURE_DRIFT = build_query(
    _FEATURE_VALUES,
    """curves AS (
        SELECT other, feature,
               count(value) FILTER (dataset = 'train') OVER up AS train_so_far,
               count(value) FILTER (dataset = other) OVER up AS test_so_far,
               count(value) FILTER (dataset = 'train') OVER pair AS n_train,
               count(value) FILTER (dataset = other) OVER pair AS n_test
        FROM long
        JOIN (SELECT DISTINCT dataset AS other FROM attempts WHERE dataset != 'train')
            ON dataset IN ('train', other)
        WINDOW pair AS (PARTITION BY other, feature), up AS (pair ORDER BY round(value, 6))
    )""",
    """SELECT other AS dataset, feature, n_train, n_test,
              max(abs(train_so_far / nullif(n_train, 0) - test_so_far / nullif(n_test, 0))) AS ks
       FROM curves GROUP BY ALL""",
)

FEATURE_CORRELATION = build_query(
    _FEATURE_VALUES,
    "filled AS (SELECT traj_id, feature, coalesce(value, 0) AS value FROM long)",
    f"""SELECT a.feature AS feature_a, b.feature AS feature_b,
               if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
                  {snap_to_zero("corr(a.value, b.value)")}, NULL) AS correlation
        FROM filled a JOIN filled b ON a.traj_id = b.traj_id AND a.feature < b.feature
        GROUP BY 1, 2""",
)
