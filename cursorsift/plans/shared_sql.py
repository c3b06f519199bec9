"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They use one row per point, ``lag`` and ``GROUP BY``, and share no code with the library's array
expressions, so they serve as an independent reference implementation.
"""


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)} {select}"


def snap_to_zero(value: str, tolerance: str = "1e-12") -> str:
    """Return SQL that replaces ``value`` with 0 if its magnitude is below ``tolerance``."""
    return f"CASE WHEN abs({value}) < {tolerance} THEN 0 ELSE {value} END"


def f_score(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """Return SQL that computes the precision-weighted F-score from confusion matrix counts."""
    return (
        f"coalesce(500 * ({tp}) / nullif(5 * ({tp}) + 3 * ({fp}) + 2 * ({fn}), 0), 0)"
    )


def build_points_cte(source: str) -> str:
    """Build the ``pts`` CTE, with one row per path point of the attempts in ``source``."""
    return f"""
    pts AS (
        SELECT traj_id, (row_number() OVER (PARTITION BY traj_id ORDER BY i) - 1)::INT AS seq,
               p.x AS x, p.y AS y, p.t AS t
        FROM (SELECT traj_id, unnest(points) AS p, generate_subscripts(points, 1) AS i
              FROM {source})
        WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND p.t IS NOT NULL
    )"""


LABEL_CLASS = (
    "CASE label WHEN 1 THEN 'human' WHEN 0 THEN 'machine' ELSE 'unlabelled' END"
)
ID_HASH = "(((traj_id & 2147483647) * 2654435761) & 4294967295)"
FOLD = f"({ID_HASH} * 5 // 4294967296)::INT"

POINTS = build_points_cte("attempts")

LOGGED_POINTS = """
pts AS (
    SELECT * FROM pointer_log WHERE x IS NOT NULL AND y IS NOT NULL AND t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY traj_id, seq ORDER BY received_at, x, y, t) = 1
)"""

STEPS = """
steps AS (
    SELECT traj_id, seq, dx, dy, dt, sqrt(dx * dx + dy * dy) AS dist, t - dt / 2 AS t_mid
    FROM (SELECT *, x::BIGINT - lag(x) OVER w AS dx, y::BIGINT - lag(y) OVER w AS dy,
                 t - lag(t) OVER w AS dt
          FROM pts WINDOW w AS (PARTITION BY traj_id ORDER BY seq))
    WHERE dx IS NOT NULL
),
velocities AS (
    SELECT traj_id, seq, t_mid, dist / dt AS v, dx / dt AS vx, dy / dt AS vy
    FROM steps WHERE dt > 0
),
accelerations AS (
    SELECT traj_id, seq, dv / span AS a, dvx / span AS ax, dvy / span AS ay
    FROM (SELECT *, v - lag(v) OVER w AS dv, vx - lag(vx) OVER w AS dvx,
                 vy - lag(vy) OVER w AS dvy, t_mid - lag(t_mid) OVER w AS span
          FROM velocities WINDOW w AS (PARTITION BY traj_id ORDER BY seq))
    WHERE span > 0
),
moves AS (
    SELECT *, atan2(dy, dx) AS heading, lag(dx) OVER w * dx + lag(dy) OVER w * dy AS dot,
           atan2(lag(dx) OVER w * dy - lag(dy) OVER w * dx, dot) AS turn
    FROM steps WHERE dist > 0 WINDOW w AS (PARTITION BY traj_id ORDER BY seq)
),
x_moves AS (
    SELECT *, lag(dx) OVER (PARTITION BY traj_id ORDER BY seq) AS previous FROM steps WHERE dx != 0
),
y_moves AS (
    SELECT *, lag(dy) OVER (PARTITION BY traj_id ORDER BY seq) AS previous FROM steps WHERE dy != 0
)"""

CHECKED_LINES = r"""
raw_lines AS (
    SELECT dataset, delivery, regexp_replace(line, '\r$', '') AS line
    FROM (SELECT 'train' AS dataset, delivery, line FROM train_lines
          UNION ALL SELECT dataset, delivery, line FROM test_lines)
),
checked AS (
    SELECT *, string_split(line, ' ') AS fields,
           CASE WHEN len(fields) != if(dataset = 'train', 4, 3) THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '\d{1,18}') THEN 'bad_id'
                WHEN replace(fields[2], ';', '') = '' THEN 'no_points'
                WHEN NOT regexp_full_match(regexp_replace(fields[2], ';$', '') || ';',
                                           '(-?\d{1,9},-?\d{1,9},-?\d{1,9};)+') THEN 'bad_point'
                WHEN NOT regexp_full_match(fields[3], '-?\d{1,9}(\.\d+)?,-?\d{1,9}(\.\d+)?')
                    THEN 'bad_target'
                WHEN fields[4] NOT IN ('0', '1') THEN 'bad_label'
           END AS error
    FROM raw_lines WHERE replace(line, ' ', '') != ''
),
decoded AS (
    SELECT dataset, delivery, line, try_cast(fields[1] AS BIGINT) AS traj_id,
           [{'x': try_cast(split_part(p, ',', 1) AS INT),
             'y': try_cast(split_part(p, ',', 2) AS INT),
             't': try_cast(split_part(p, ',', 3) AS BIGINT)}
            FOR p IN string_split(rtrim(fields[2], ';'), ';')] AS points,
           try_cast(split_part(fields[3], ',', 1) AS DOUBLE) AS target_x,
           try_cast(split_part(fields[3], ',', 2) AS DOUBLE) AS target_y,
           try_cast(fields[4] AS INT) AS label
    FROM checked WHERE error IS NULL
),
records AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY dataset, traj_id ORDER BY delivery DESC, line DESC) = 1
)"""

CURRENT_SCORES = """
scores AS (
    SELECT detector_id, traj_id, human_score FROM detector_scores
    WHERE human_score BETWEEN 0 AND 1 AND NOT isnan(human_score)
    QUALIFY row_number() OVER (
        PARTITION BY detector_id, traj_id ORDER BY scored_at DESC, human_score) = 1
)"""
