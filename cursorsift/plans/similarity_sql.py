"""DuckDB SQL for the exact replay queries."""

from cursorsift.plans.shared_sql import LOGGED_POINTS, POINTS, STEPS, build_query

_MOVEMENTS = """
movements AS (
    SELECT traj_id, list((dx, dy, dt) ORDER BY seq) AS movement FROM steps
    GROUP BY traj_id HAVING count(*) >= 9
)"""

REPLAYED_PATHS = build_query(
    POINTS,
    STEPS,
    _MOVEMENTS,
    """SELECT traj_id, min(traj_id) OVER same AS group_id, count(*) OVER same AS group_size,
              count(*) FILTER (label = 0) OVER same AS known_machines
       FROM movements JOIN attempts USING (traj_id)
       WINDOW same AS (PARTITION BY movement) QUALIFY group_size > 1""",
)

REPLAY_DEVICE_RINGS = build_query(
    LOGGED_POINTS,
    STEPS,
    _MOVEMENTS,
    """senders AS (
        SELECT DISTINCT movement, device_id FROM movements JOIN challenges USING (traj_id)
    )""",
    """links AS (
        SELECT DISTINCT a.device_id, b.device_id AS other
        FROM senders a JOIN senders b ON a.movement = b.movement AND a.device_id != b.device_id
    )""",
    """reachable AS (
        SELECT device_id, other FROM links
        UNION
        SELECT r.device_id, l.other FROM reachable r JOIN links l ON l.device_id = r.other
    )""",
    "SELECT device_id, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY ALL",
)
