"""DuckDB SQL for the point, step and segment queries."""

from cursorsift.plans.shared_sql import POINTS, STEPS, build_query, snap_to_zero

EXPLODE_POINTS = build_query(
    POINTS,
    """SELECT traj_id, seq, x, y, t, target_x, target_y, label
       FROM pts JOIN attempts USING (traj_id)""",
)

STEP_DELTAS = build_query(POINTS, STEPS, "SELECT * FROM steps")

STEP_VELOCITY = build_query(
    POINTS, STEPS, "SELECT traj_id, seq, v, vx, vy FROM velocities"
)

STEP_ACCELERATION = build_query(
    POINTS,
    STEPS,
    f"""SELECT traj_id, seq, {snap_to_zero("a")} AS a, {snap_to_zero("ax")} AS ax, {snap_to_zero("ay")} AS ay
        FROM accelerations""",
)

STEP_HEADING = build_query(POINTS, STEPS, "SELECT traj_id, seq, heading FROM moves")

STEP_TURN = build_query(
    POINTS, STEPS, "SELECT traj_id, seq, turn FROM moves WHERE turn IS NOT NULL"
)

BACKTRACK_RUNS = build_query(
    POINTS,
    STEPS,
    """SELECT traj_id, run::INT AS run, min(seq) AS start_seq, max(seq) AS end_seq,
              count(*) AS steps, sum(-dx)::BIGINT AS back_dist
       FROM (SELECT *, sum(if(previous < 0, 0, 1)) OVER (PARTITION BY traj_id ORDER BY seq) AS run
             FROM x_moves WHERE dx < 0)
       GROUP BY ALL""",
)

STROKE_SEGMENTS = build_query(
    POINTS,
    STEPS,
    """marked AS (
        SELECT traj_id, seq, t, dt, dist, coalesce(dt > 5 * usual, false) AS paused
        FROM pts LEFT JOIN steps USING (traj_id, seq)
        LEFT JOIN (SELECT traj_id, median(dt) AS usual FROM steps WHERE dt > 0 GROUP BY ALL)
            USING (traj_id)
    )""",
    """SELECT traj_id, stroke::INT AS stroke, min(seq) AS start_seq, max(seq) AS end_seq,
              arg_max(t, seq) - arg_min(t, seq) AS duration,
              coalesce(sum(dist) FILTER (NOT paused), 0) AS path_len,
              max(dt) FILTER (paused) AS pause_before
       FROM (SELECT *, 1 + sum(paused::INT) OVER (PARTITION BY traj_id ORDER BY seq) AS stroke
             FROM marked)
       GROUP BY ALL""",
)

RESAMPLE_PATHS = build_query(
    POINTS,
    STEPS,
    """legs AS (
        SELECT traj_id, dx, dy, dist, sum(dist) OVER (PARTITION BY traj_id) AS whole,
               sum(dist) OVER (PARTITION BY traj_id ORDER BY seq) - dist AS before
        FROM moves
    )""",
    """offsets AS (
        SELECT traj_id, sample_no, sum(dx * done) AS off_x, sum(dy * done) AS off_y
        FROM (SELECT *, least(greatest((whole * sample_no / 31 - before) / dist, 0), 1) AS done
              FROM (SELECT *, unnest(range(32)) AS sample_no FROM legs))
        GROUP BY ALL
    )""",
    f"""SELECT traj_id, sample_no::INT AS sample_no,
               {snap_to_zero("x + coalesce(off_x, 0)", "1e-9")} AS x,
               {snap_to_zero("y + coalesce(off_y, 0)", "1e-9")} AS y
        FROM (SELECT *, unnest(range(32)) AS sample_no FROM pts WHERE seq = 0)
        LEFT JOIN offsets USING (traj_id, sample_no)""",
)
