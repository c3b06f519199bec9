"""DuckDB SQL for the final results of the streaming queries."""

from cursorsift.plans.evaluation_sql import COUNTS
from cursorsift.plans.shared_sql import (
    CHECKED_LINES,
    CURRENT_SCORES,
    LOGGED_POINTS,
    STEPS,
    f_score,
    build_query,
)

STREAM_INGEST_LINES = build_query(
    CHECKED_LINES,
    """SELECT DISTINCT ON (dataset, line) dataset, traj_id, len(points) AS n_points,
              points[-1].t - points[1].t AS duration, target_x, target_y
       FROM decoded WHERE dataset != 'train'""",
)

STREAM_ATTEMPT_FEATURES = build_query(
    LOGGED_POINTS,
    STEPS,
    """SELECT traj_id, count(*) AS n_points, arg_max(t, seq) - arg_min(t, seq) AS duration,
              coalesce(sum(dist), 0) AS path_len, count(*) FILTER (dx < 0) AS back_steps,
              max(dist / dt) FILTER (dt > 0) AS v_max
       FROM pts LEFT JOIN steps USING (traj_id, seq) GROUP BY traj_id""",
)

STREAM_CHALLENGE_OUTCOMES = """
SELECT c.traj_id, issued_at, count(DISTINCT seq) AS points_in_time,
       min(received_at) AS first_received_at, if(count(seq) > 0, 'answered', 'expired') AS outcome
FROM challenges c
LEFT JOIN pointer_log p
    ON p.traj_id = c.traj_id AND received_at BETWEEN issued_at AND issued_at + INTERVAL 2 MINUTES
GROUP BY 1, 2"""

STREAM_DEVICE_SESSIONS = build_query(
    """marked AS (
        SELECT *, moved_at - lag(moved_at) OVER (PARTITION BY device_id ORDER BY moved_at)
                      > INTERVAL 5 MINUTES AS opens
        FROM pointer_log WHERE device_id IS NOT NULL AND moved_at IS NOT NULL
    )""",
    """SELECT device_id, min(moved_at) AS first_moved_at, max(moved_at) AS last_moved_at,
              count(DISTINCT traj_id) AS attempts, count(DISTINCT (traj_id, seq)) AS points
       FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY moved_at) AS n
             FROM marked)
       GROUP BY device_id, n""",
)

STREAM_FLAG_RATE = build_query(
    """windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, scored_at)
                      - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM (SELECT DISTINCT * FROM detector_scores
              WHERE human_score BETWEEN 0 AND 1 AND NOT isnan(human_score))
        JOIN detectors USING (detector_id)
    )""",
    """SELECT detector_id, window_start, count(*) AS scored,
              count(*) FILTER (human_score < threshold) AS flagged, flagged / scored AS flag_rate
       FROM windowed GROUP BY 1, 2""",
)

STREAM_REVIEW_SCORE = build_query(
    CURRENT_SCORES,
    """truths AS (
        SELECT DISTINCT ON (traj_id) traj_id, label FROM label_reviews
        ORDER BY reviewed_at DESC, review_id DESC
    )""",
    """cases AS (
        SELECT detector_id, label, human_score < threshold AS flagged
        FROM detectors LEFT JOIN scores USING (detector_id) LEFT JOIN truths USING (traj_id)
    )""",
    f"SELECT *, {f_score()} AS score FROM (SELECT detector_id, {COUNTS} FROM cases GROUP BY ALL)",
)
