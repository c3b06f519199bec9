"""The evaluation queries in DuckDB SQL."""

from cursorsift.plans.shared_sql import (
    CURRENT_SCORES,
    FOLD,
    POINTS,
    STEPS,
    f_score,
    build_query,
)

# One row per detector and labelled attempt, including unscored attempts.
_CASES = f"""{CURRENT_SCORES},
cases AS (
    SELECT d.detector_id, a.traj_id, label, human_score, threshold,
           coalesce(human_score < threshold, false) AS flagged
    FROM detectors d LEFT JOIN attempts a ON label IN (0, 1)
    LEFT JOIN scores s ON s.detector_id = d.detector_id AND s.traj_id = a.traj_id
)"""

COUNTS = """
    count(*) FILTER (flagged AND label = 0) AS tp, count(*) FILTER (flagged AND label = 1) AS fp,
    count(*) FILTER (NOT flagged AND label = 0) AS fn,
    count(*) FILTER (NOT flagged AND label = 1) AS tn"""

_PRECISION_AND_RECALL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall"""
_MEASURES = f"{_PRECISION_AND_RECALL}, {f_score()} AS score"
_MACHINES = "(SELECT count(*) FROM attempts WHERE label = 0)"

THRESHOLD_CLASSIFY = """
SELECT *, (human_score >= 0.87::DOUBLE)::INT AS predicted_label
FROM (SELECT traj_id, detector_id, scored_at,
             if(human_score BETWEEN 0 AND 1, human_score, NULL) AS human_score
      FROM detector_scores)"""

EXPORT_PREDICTIONS = build_query(
    CURRENT_SCORES,
    "SELECT detector_id, traj_id FROM scores WHERE human_score < 0.87::DOUBLE",
)

ASSIGN_FOLDS = f"SELECT traj_id, label, {FOLD} AS fold FROM attempts"

CONFUSION_COUNTS = build_query(
    _CASES,
    f"""SELECT detector_id, {COUNTS}, count(traj_id) - count(human_score) AS unscored
        FROM cases GROUP BY detector_id""",
)

PRECISION_RECALL = f"SELECT *, {_PRECISION_AND_RECALL} FROM ({CONFUSION_COUNTS})"

WEIGHTED_F_SCORE = build_query(
    _CASES,
    f"""in_folds AS (
        SELECT detector_id, fold, flagged, if(fold IN (-1, {FOLD}), label, NULL) AS label
        FROM (SELECT *, unnest(range(-1, 5))::INT AS fold FROM cases)
    )""",
    f"""SELECT detector_id, fold, {_MEASURES}
        FROM (SELECT detector_id, fold, {COUNTS} FROM in_folds GROUP BY ALL)""",
)

THRESHOLD_SWEEP = build_query(
    _CASES,
    """tried AS (
        SELECT detector_id, threshold_pct, label,
               coalesce(human_score < threshold_pct / 100, false) AS flagged
        FROM (SELECT *, unnest(range(1, 101))::INT AS threshold_pct FROM cases)
    )""",
    f"""SELECT *, row_number() OVER (
                      PARTITION BY detector_id ORDER BY score DESC, threshold_pct
                  )::INT AS score_rank
        FROM (SELECT *, {_MEASURES}
              FROM (SELECT detector_id, threshold_pct, {COUNTS} FROM tried GROUP BY ALL))""",
)

PRECISION_RECALL_CURVE = build_query(
    CURRENT_SCORES,
    """cuts AS (
        SELECT DISTINCT detector_id, dense_rank() OVER up AS cut_no, human_score AS cut,
               sum(1 - label) OVER up::BIGINT AS tp, sum(label) OVER up::BIGINT AS fp
        FROM scores JOIN attempts USING (traj_id) WHERE label IN (0, 1)
        WINDOW up AS (PARTITION BY detector_id ORDER BY human_score)
    )""",
    f"""SELECT *,
               row_number() OVER (PARTITION BY detector_id ORDER BY score DESC, cut) = 1 AS is_best
        FROM (SELECT *, {_MEASURES} FROM (SELECT *, {_MACHINES} - tp AS fn FROM cuts))""",
)

SCORE_CALIBRATION = build_query(
    CURRENT_SCORES,
    """SELECT detector_id, least(floor(human_score * 10), 9)::INT AS bin, count(*) AS attempts,
              avg(human_score) AS mean_score, avg(label) AS human_share,
              avg((human_score - label) ** 2) AS brier
       FROM scores JOIN attempts USING (traj_id) WHERE label IN (0, 1) GROUP BY ALL""",
)

ERROR_SLICES = build_query(
    _CASES,
    POINTS,
    STEPS,
    """kinds AS (
        SELECT traj_id, if(bool_or(dx < 0), 'yes', 'no') AS goes_back,
               CASE WHEN count(pts.seq) < 30 THEN 'short' WHEN count(pts.seq) >= 150 THEN 'long'
                    ELSE 'medium' END AS band
        FROM attempts LEFT JOIN pts USING (traj_id) LEFT JOIN steps USING (traj_id, seq)
        GROUP BY traj_id
    )""",
    """SELECT detector_id, coalesce(goes_back, 'all') AS backtracks,
              coalesce(band, 'all') AS length_band, count(*) AS attempts,
              count(*) FILTER (flagged AND label = 1) AS false_alarms,
              count(*) FILTER (NOT flagged AND label = 0) AS misses,
              avg((flagged = (label = 1))::INT) AS error_rate
       FROM cases JOIN kinds USING (traj_id) WHERE human_score IS NOT NULL
       GROUP BY detector_id, CUBE (goes_back, band)""",
)

DETECTOR_AGREEMENT = build_query(
    CURRENT_SCORES,
    """verdicts AS (
        SELECT detector_id, traj_id, human_score < threshold AS flagged
        FROM scores JOIN detectors USING (detector_id)
    )""",
    """SELECT *, 2 * (n_both * n_neither - only_a * only_b)
                 / nullif((n_both + only_a) * (only_a + n_neither)
                          + (n_both + only_b) * (only_b + n_neither), 0) AS kappa
       FROM (SELECT a.detector_id AS detector_a, b.detector_id AS detector_b,
                    count(*) FILTER (a.flagged AND b.flagged) AS n_both,
                    count(*) FILTER (a.flagged AND NOT b.flagged) AS only_a,
                    count(*) FILTER (b.flagged AND NOT a.flagged) AS only_b,
                    count(*) FILTER (NOT a.flagged AND NOT b.flagged) AS n_neither
             FROM verdicts a
             JOIN verdicts b ON a.traj_id = b.traj_id AND a.detector_id < b.detector_id
             GROUP BY ALL)""",
)

SCORE_SUBMISSIONS = build_query(
    f"""counts AS (
        SELECT submission, count(s.traj_id) AS listed,
               count(s.traj_id) FILTER (a.traj_id IS NULL) AS unknown_ids,
               count(*) FILTER (label = 0) AS tp, count(*) FILTER (label = 1) AS fp,
               {_MACHINES} - tp AS fn
        FROM (SELECT DISTINCT * FROM submissions) s LEFT JOIN attempts a ON a.traj_id = s.traj_id
        GROUP BY submission
    )""",
    f"""SELECT *, rank() OVER (ORDER BY score DESC)::INT AS score_rank
        FROM (SELECT *, {_MEASURES} FROM counts)""",
)
