"""SQL expressions for an attempt's path, label class and validation fold."""

from cursorsift.schema import HUMAN, MACHINE, PATH_TYPE

FOLDS = 5

# For an absent value, array_contains returns null if the array has a null and false otherwise.
# This check supports codegen, so arrays without nulls (the usual case) skip the interpreted filter.
_HAS_COMPLETE_POINTS = " AND ".join(
    f"array_contains(points.{axis}, 2147483647) IS FALSE" for axis in "xyt"
)

# Points in their original order, excluding those with a null x, y or t; empty for a null array.
PATH = f"""CASE
    WHEN points IS NULL THEN CAST(array() AS {PATH_TYPE})
    WHEN {_HAS_COMPLETE_POINTS} THEN points
    ELSE filter(points, p -> p.x IS NOT NULL AND p.y IS NOT NULL AND p.t IS NOT NULL)
END"""

IS_LABELED = f"label IN ({MACHINE}, {HUMAN})"

LABEL_CLASS = f"CASE label WHEN {HUMAN} THEN 'human' WHEN {MACHINE} THEN 'machine' ELSE 'unlabelled' END"

# Knuth's multiplicative hash of the id, modulo 2^32. Reproducible in any tool with 64-bit integers.
ID_HASH = "pmod(pmod(traj_id, 2147483648L) * 2654435761L, 4294967296L)"


def fold_index(num_folds: int = FOLDS) -> str:
    """Return the attempt's zero-based validation fold, determined only by its id."""
    return f"int({ID_HASH} * {num_folds} div 4294967296L)"
