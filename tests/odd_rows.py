"""Synthetic edge-case rows for every input table. Malformed rows are intentional."""

from datetime import datetime, timedelta

from tests.builders import MAX_COORDINATE

NOON = datetime(2024, 5, 8, 12)

# Seven points covering a zero-distance step, a zero-duration move, a U-turn and a right angle.
GOLDEN_PATH = [
    (0, 0, 0),
    (3, 4, 10),
    (9, 4, 20),
    (9, 4, 30),
    (12, 4, 30),
    (6, 4, 50),
    (6, 12, 60),
]

# Maps each malformed labeled line to its first validation error.
FAULTS = {
    "1 0,0,0; 5,5": "field_count",
    "1 0,0,0; 5,5 1 ": "field_count",
    " 1 0,0,0; 5,5 1": "field_count",
    "1\t0,0,0;\t5,5\t1": "field_count",
    "\t": "field_count",
    "a 0,0,0; 5,5 1": "bad_id",
    "-1 0,0,0; 5,5 1": "bad_id",
    "\N{FULLWIDTH DIGIT ONE} 0,0,0; 5,5 1": "bad_id",
    "\N{BYTE ORDER MARK}1 0,0,0; 5,5 1": "bad_id",
    " 0,0,0; 5,5 1": "bad_id",
    f"{10**18} 0,0,0; 5,5 1": "bad_id",
    "3 ; 5,5 1": "no_points",
    "3  5,5 1": "no_points",
    "4 0,0;1,1,1; 5,5 1": "bad_point",
    "4 0,0,0;; 5,5 1": "bad_point",
    "4 ;0,0,0 5,5 1": "bad_point",
    "4 0,1.5,0; 5,5 7": "bad_point",
    "4 +1,0,0; 5,5 1": "bad_point",
    f"4 0,0,{MAX_COORDINATE + 1}; 5,5 1": "bad_point",
    "6 0,0,0; NaN,5 1": "bad_target",
    "6 0,0,0; 5.,5 1": "bad_target",
    "6 0,0,0; 1e3,5 1": "bad_target",
    "6 0,0,0; 5,5,5 1": "bad_target",
    "7 0,0,0; 5,5 2": "bad_label",
    "7 0,0,0; 5,5 01": "bad_label",
    "7 0,0,0; 5,5 1\N{LINE SEPARATOR}": "bad_label",
    "7 0,0,0; 5,5 ": "bad_label",
}


def _at(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def _make_recording(variant: int, offset: int) -> list[tuple[int, int, int]]:
    return [
        (offset + variant * i * i, offset - i % 3, offset + 7 * i) for i in range(10)
    ]


_EDGE_CASE_PATHS = [
    None,
    [],
    [None, (None, 1, 1)],
    [(5, 5, 5)],
    [(0, 0, 0), (3, 4, 10)],
    [(0, 0, 0), None, (1, None, 4), (3, 4, 10), (7, 7, None), (-1, -26, 11)],
    [(1, 1, 0), (1, 1, 10), (1, 1, 20)],
    [(0, 0, 5), (3, 4, 5), (6, 8, 5)],
    [(0, 0, 10), (3, 4, 0), (6, 8, 10)],
    [(0, 0, 0), (5, 0, 100), (6, 0, 0), (9, 0, 100), (9, 3, 20), (0, 3, 30)],
    [(9, 0, 0), (6, 0, 1), (6, 0, 2), (3, 0, 3), (4, 0, 9), (2, 0, 14), (2, 0, 99)],
    [(0, 0, 0), (-5, 0, 1), (0, 0, 2), (0, -5, 3), (0, 0, 4), (0, 5, 5), (0, 0, 6)],
    [
        (-MAX_COORDINATE, -MAX_COORDINATE, -MAX_COORDINATE),
        (MAX_COORDINATE, MAX_COORDINATE - 1, 0),
        (-MAX_COORDINATE + 1, -MAX_COORDINATE + 1, 7),
        (MAX_COORDINATE, -MAX_COORDINATE, MAX_COORDINATE),
    ],
    GOLDEN_PATH,
    _make_recording(1, 0),
    _make_recording(1, -40),
    [None, *_make_recording(1, 900)],
    _make_recording(1, 0)[:9],
    _make_recording(1, 3)[:9],
]

_ATTEMPTS = [
    *((i, "train", path, 9.0, 16.0, i % 2) for i, path in enumerate(_EDGE_CASE_PATHS)),
    (101, "train", GOLDEN_PATH, None, 16.0, 1),
    (102, "train", GOLDEN_PATH, 9.0, None, 0),
    (103, "train", GOLDEN_PATH, -0.0, 0.0, 1),
    (104, "train", GOLDEN_PATH[:3], 0.0, -0.0, 7),
    (105, "Train", GOLDEN_PATH, -17.25, 0.1, 1),
    (106, "", GOLDEN_PATH, 12345678.5, 9.0, None),
    (107, "a/b=c %41", [(5, 5, 5)], 9.0, 16.0, 0),
    (108, "007", [], None, None, None),
    (-3, "train", GOLDEN_PATH, 9.0, 16.0, 1),
    (2**63 - 1, "train", GOLDEN_PATH, 9.0, 16.0, 0),
]

_TRAIN_LINES = [
    *((1, line) for line in FAULTS),
    *((2, line) for line in (None, "", "   ", "\r", " \r")),
    (1, "900 1,1,1;2,2,2; 5,5 1"),
    (1, "900 1,1,1;2,2,2; 5,5 1\r"),
    (3, "0900 9,9,9;8,8,8;7,7,7 -5.25,-0 0"),
    (3, "900 1,1,1 5,5 1"),
    (4, "900 broken 5,5 1"),
    (
        4,
        f"{10**18 - 1} -{MAX_COORDINATE},{MAX_COORDINATE},-{MAX_COORDINATE};007,-0,0; {MAX_COORDINATE}.5,0.000001 0",
    ),
    (4, "901 -007,000,-000;010,-09,000000001 00.50,-007 1"),
    (40, None),
]

_TEST_LINES = [
    ("round1", 1, "900 1,1,9;2,2,2; 5,5\r"),
    ("round1", 2, "900 1,1,9;2,2,2; 5,5"),
    ("round1", 2, "0900 1,1,9;2,2,2; 5,5"),
    ("round2", 2, "900 1,1,9;2,2,2; 5,5"),
    ("round2", 2, "901 1,1,1; 5,5 1"),
    ("Round1", 1, "900 3,3,3 5,5"),
    ("", 1, "900 4,4,4; 5,5"),
    ("a/b=c %41", 1, "900 5,5,5; 5,5"),
    ("007", 2, "900 6,6,6; 5,5"),
]

_SCORES = [
    (0, 2, 0.87, NOON),
    (1, 2, 0.86, NOON),
    (1, 2, 0.86, NOON),
    (2, 2, 0.9, NOON),
    (2, 2, 0.1, NOON),
    (3, 2, 0.29, _at(minutes=15)),
    (3, 2, 0.99, _at(minutes=15, microseconds=-1)),
    (3, 2, float("nan"), _at(hours=1)),
    (4, 2, None, NOON),
    (4, 1, 1.5, NOON),
    (5, 1, -0.0, NOON),
    (5, 1, 0.0, NOON),
    (6, 1, 1.0, NOON),
    (7, 1, 0.3, NOON),
    (8, 1, 0.57, NOON),
    (104, 1, 0.2, NOON),
    (555, 1, 0.2, NOON),
    (555, 2, 0.2, NOON),
    (1, 99, 0.2, NOON),
]

_REVIEWS = [
    (-1, 1, 0, _at(hours=2)),
    (-2, 1, 1, _at(hours=2)),
    (-3, 2, 1, _at(hours=1)),
    (-4, 2, None, _at(hours=3)),
    (-5, 3, 0, _at(hours=1)),
    (-6, 3, 5, _at(hours=2)),
    (-7, 555, 0, NOON),
    (-8, 106, None, NOON),
    (-9, 0, 1, NOON),
]

# Devices 1-4 are linked transitively by three shared recordings; device 5 only replays its own.
_REPLAYS = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3), (5, 4), (5, 4), (None, 4)]

_CHALLENGES = [
    *((10 + i, device, NOON, 5.0, None) for i, (device, _) in enumerate(_REPLAYS)),
    (1, 7, NOON, 1.5, 2.5),
    (1, 7, NOON, 1.5, 2.5),
    (2, None, NOON, None, None),
    (4, 7, NOON, 1.0, 1.0),
]

_POINTER_LOG = [
    *(
        (10 + i, 2 * seq, device, *point, NOON, _at(seconds=seq))
        for i, (device, variant) in enumerate(_REPLAYS)
        for seq, point in enumerate(_make_recording(variant, i))
    ),
    (1, 0, 7, 9, 9, 9, NOON, _at(microseconds=-1)),
    (1, 0, 7, 9, 9, 9, NOON, NOON),
    (1, 0, 7, 9, 9, 9, NOON, _at(days=1)),
    (1, 0, 7, 1, 1, 1, NOON, _at(days=1)),
    (1, 1, 7, 5, 5, 20, _at(minutes=5), _at(minutes=2)),
    (1, 1, 7, 4, 5, 30, _at(minutes=5), _at(minutes=2)),
    (1, 1, 7, None, 5, 3, _at(minutes=5), _at(minutes=1)),
    (1, 2, 8, -1, -1, 25, _at(minutes=-8), _at(minutes=2)),
    (1, 5, 7, 0, 0, 2, _at(minutes=10, microseconds=1), _at(minutes=2, microseconds=1)),
    (2, 0, None, None, None, None, None, NOON),
    (3, 4095, 7, 1, 1, 1, _at(minutes=12), _at(minutes=22)),
    (3, 4096, 7, 1, 1, 1, _at(minutes=12), _at(minutes=22, microseconds=1)),
    (3, 4097, 7, 1, 1, -4, None, NOON),
    (
        3,
        2**31 - 1,
        7,
        MAX_COORDINATE,
        -MAX_COORDINATE,
        MAX_COORDINATE,
        datetime(1969, 12, 31, 23, 58),
        NOON,
    ),
    (3, 7, 7, 2, 2, 2, datetime(1970, 1, 1, 0, 4), NOON),
]

EDGE_CASE_ROWS = {
    "attempts": _ATTEMPTS,
    "train_lines": _TRAIN_LINES,
    "test_lines": _TEST_LINES,
    "detectors": [(-1, "never", 0.0)],
    "detector_scores": _SCORES,
    "label_reviews": _REVIEWS,
    "submissions": [
        ("only nulls", None),
        ("", 0),
        ("", 0),
        (" ", 0),
        (" ", 104),
        (" ", 555),
    ],
    "challenges": _CHALLENGES,
    "pointer_log": _POINTER_LOG,
}
