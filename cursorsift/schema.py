"""The data model: label codes, the path type and the input table schemas.

An *attempt* is one response to a verification challenge: a list of ``(x, y, t)`` points in capture
order, a target and an optional label. Its *path* is that list without the incomplete points.
``t`` is an offset in milliseconds that may repeat or decrease, so it is not used to order points.
"""

MACHINE = 0
HUMAN = 1

# The only dataset whose text records include a label.
TRAINING_SET = "train"

PATH_TYPE = "array<struct<x:int,y:int,t:bigint>>"

TABLE_SCHEMAS = {
    "train_lines": "delivery int, line string",
    "test_lines": "dataset string, delivery int, line string",
    "attempts": (
        f"traj_id bigint, dataset string, points {PATH_TYPE}, "
        "target_x double, target_y double, label int"
    ),
    "label_reviews": "review_id bigint, traj_id bigint, label int, reviewed_at timestamp_ntz",
    "detectors": "detector_id bigint, detector_name string, threshold double",
    "detector_scores": (
        "traj_id bigint, detector_id bigint, human_score double, scored_at timestamp_ntz"
    ),
    "submissions": "submission string, traj_id bigint",
    "challenges": (
        "traj_id bigint, device_id bigint, issued_at timestamp_ntz, "
        "target_x double, target_y double"
    ),
    "pointer_log": (
        "traj_id bigint, seq int, device_id bigint, x int, y int, t bigint, "
        "moved_at timestamp_ntz, received_at timestamp_ntz"
    ),
}
