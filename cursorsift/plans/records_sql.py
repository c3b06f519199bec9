"""DuckDB SQL for the record queries."""

from cursorsift.plans.shared_sql import CHECKED_LINES, POINTS, build_query

VALIDATE_RECORDS = build_query(
    CHECKED_LINES, "SELECT dataset, delivery, line, error FROM checked"
)

SCAN_LABELED = build_query(
    CHECKED_LINES,
    "SELECT traj_id, points, target_x, target_y, label FROM decoded WHERE dataset = 'train'",
)

SCAN_UNLABELED = build_query(
    CHECKED_LINES,
    """SELECT dataset, traj_id, points, target_x, target_y, label
       FROM decoded WHERE dataset != 'train'""",
)

PARSE_POINTS = build_query(
    CHECKED_LINES, "SELECT dataset, delivery, traj_id, points FROM decoded"
)

PARSE_TARGET = build_query(
    CHECKED_LINES, "SELECT dataset, delivery, traj_id, target_x, target_y FROM decoded"
)

INGEST_ATTEMPT_FILES = build_query(
    CHECKED_LINES,
    """SELECT dataset, delivery, n_lines, n_lines - coalesce(n_filled, 0) AS n_blank,
              coalesce(n_errors, 0) AS n_faulty,
              coalesce(n_filled - n_errors, 0) - coalesce(n_won, 0) AS n_superseded,
              coalesce(n_won, 0) AS n_stored, coalesce(points_won, 0)::BIGINT AS n_points
       FROM (SELECT dataset, delivery, count(*) AS n_lines FROM raw_lines GROUP BY ALL)
       LEFT JOIN (SELECT dataset, delivery, count(*) AS n_filled, count(error) AS n_errors
                  FROM checked GROUP BY ALL) USING (dataset, delivery)
       LEFT JOIN (SELECT dataset, delivery, count(*) AS n_won, sum(len(points)) AS points_won
                  FROM records GROUP BY ALL) USING (dataset, delivery)""",
)

UPSERT_ATTEMPT_DELIVERIES = build_query(
    CHECKED_LINES,
    """SELECT dataset, traj_id, first_delivery, last_delivery, n_deliveries,
              len(points) AS n_points, target_x, target_y, label
       FROM records
       JOIN (SELECT dataset, traj_id, min(delivery) AS first_delivery,
                    max(delivery) AS last_delivery, count(DISTINCT delivery) AS n_deliveries
             FROM decoded GROUP BY ALL) USING (dataset, traj_id)""",
)

MERGE_LABEL_REVIEWS = """
SELECT traj_id, a.label AS old_label, if(n IS NULL, a.label, r.label) AS label,
       coalesce(n, 0) AS n_reviews, reviewed_at,
       n IS NOT NULL AND r.label IS DISTINCT FROM a.label AS changed
FROM attempts a
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY traj_id) AS n FROM label_reviews
    WHERE label IS NULL OR label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY traj_id ORDER BY reviewed_at DESC, review_id DESC) = 1
) r USING (traj_id)"""

# Only correct for targets that DuckDB formats without scientific notation.
EXPORT_ATTEMPT_LINES = build_query(
    POINTS,
    r"""SELECT traj_id, dataset,
               concat_ws(' ', traj_id, listed,
                         regexp_replace((target_x + 0)::VARCHAR, '\.0$', '') || ','
                             || regexp_replace((target_y + 0)::VARCHAR, '\.0$', ''),
                         if(dataset = 'train', label, NULL)) AS line
        FROM attempts
        JOIN (SELECT traj_id,
                     string_agg(x || ',' || y || ',' || t || ';', '' ORDER BY seq) AS listed
              FROM pts GROUP BY ALL) USING (traj_id)
        WHERE target_x IS NOT NULL AND target_y IS NOT NULL
          AND (dataset != 'train' OR label IN (0, 1))""",
)
