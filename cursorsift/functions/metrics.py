"""Expressions that turn scores into verdicts, and verdict counts into quality measures.

Scores rise with "human", while the positive class of every measure is "machine".
"""

from cursorsift.schema import HUMAN, MACHINE

# Set high on purpose: it gives up some precision to catch more machines.
RECALL_THRESHOLD = 0.87

# NaN sorts above every number, so this rejects it too.
HAS_USABLE_SCORE = "human_score BETWEEN 0 AND 1"


def predict_label(threshold: float | str, score: str = "human_score") -> str:
    """Machine if ``score`` is below ``threshold`` (a number or a column), else human."""
    cut = threshold if isinstance(threshold, str) else f"{float(threshold)!r}D"
    return f"""CASE
        WHEN {score} < {cut} THEN {MACHINE}
        WHEN {score} >= {cut} THEN {HUMAN}
    END"""


def _safe_divide(part: str, whole: str) -> str:
    return f"coalesce(try_divide({part}, {whole}), 0D)"


def precision(tp: str = "tp", fp: str = "fp") -> str:
    """The share of flagged attempts that are machines; 0 if none is flagged."""
    return _safe_divide(tp, f"({tp}) + ({fp})")


def recall(tp: str = "tp", fn: str = "fn") -> str:
    """The share of machines that are flagged; 0 if there are none."""
    return _safe_divide(tp, f"({tp}) + ({fn})")


def f_score(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """``100 * 5PR / (2P + 3R)`` in counts, so a false alarm costs 1.5 misses; 0 if undefined."""
    return _safe_divide(f"500D * ({tp})", f"5 * ({tp}) + 3 * ({fp}) + 2 * ({fn})")
