"""DuckDB SQL for the pointer log queries."""

from cursorsift.plans.shared_sql import LOGGED_POINTS, build_query

ASSEMBLE_TRAJECTORIES = build_query(
    LOGGED_POINTS,
    """SELECT *
       FROM (SELECT traj_id, list(struct_pack(x, y, t) ORDER BY seq) AS points,
                    greatest(max(seq)::BIGINT + 1, 0) - count(*) FILTER (seq >= 0) AS missing_points
             FROM pts GROUP BY traj_id)
       LEFT JOIN (SELECT DISTINCT traj_id, target_x, target_y FROM challenges) USING (traj_id)""",
)

POINTER_LOG_AUDIT = build_query(
    """judged AS (
        SELECT *, CASE WHEN x IS NULL OR y IS NULL OR t IS NULL THEN 'incomplete'
                       WHEN row_number() OVER w = 1 THEN 'accepted'
                       WHEN [x, y, t] = first_value([x, y, t]) OVER w THEN 'repeated'
                       ELSE 'conflicting' END AS kind
        FROM pointer_log
        WINDOW w AS (PARTITION BY traj_id, seq, x IS NULL OR y IS NULL OR t IS NULL
                     ORDER BY received_at, x, y, t)
    )""",
    """SELECT received_at::DATE AS received_day, count(*) AS n_rows,
              count(*) FILTER (kind = 'incomplete') AS n_incomplete,
              count(*) FILTER (kind = 'accepted') AS n_accepted,
              count(*) FILTER (kind = 'repeated') AS n_repeated,
              count(*) FILTER (kind = 'conflicting') AS n_conflicting,
              count(*) FILTER (received_at - moved_at > INTERVAL 10 MINUTES) AS n_late
       FROM judged GROUP BY ALL""",
)

DEVICE_RHYTHM = build_query(
    """ticks AS (
        SELECT device_id, traj_id, seq::BIGINT AS seq, min(t) AS t FROM pointer_log
        WHERE device_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL
    )""",
    """intervals AS (
        SELECT a.device_id, a.traj_id, a.t - b.t AS dt,
               count(*) OVER (PARTITION BY a.device_id, a.t - b.t) AS n
        FROM ticks a
        JOIN ticks b ON a.device_id = b.device_id AND a.traj_id = b.traj_id AND a.seq = b.seq + 1
    )""",
    """SELECT device_id, count(DISTINCT traj_id) AS attempts, count(*) AS n_intervals,
              median(dt) AS median_dt, first(dt ORDER BY n DESC, dt) AS modal_dt,
              max(n) / count(*) AS modal_share
       FROM intervals GROUP BY device_id""",
)
