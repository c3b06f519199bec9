"""SQL expressions for array columns: adjacent-pair operations and summary statistics.

Several builders repeat their argument, so pass column names rather than expensive expressions.
"""

from collections.abc import Iterable

# Absolute values below this are treated as floating-point rounding error.
NOISE_TOLERANCE = 1e-12


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed once per row.

    The optimizer inlines single-use columns, even into lambdas, where they would be recomputed
    for every element. Lambdas should therefore reference outer values only through this helper.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def array_literal(numbers: Iterable[float]) -> str:
    """Build an array literal of doubles."""
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def drop_first(values: str) -> str:
    """Return the array without its first element."""
    return f"slice({values}, 2, greatest(size({values}) - 1, 0))"


def drop_last(values: str) -> str:
    """Return the array without its last element."""
    return f"slice({values}, 1, greatest(size({values}) - 1, 0))"


def first(values: str) -> str:
    """Return the first element, or null for an empty array."""
    return f"get({values}, 0)"


def last(values: str) -> str:
    """Return the last element, or null for an empty array."""
    return f"try_element_at({values}, -1)"


def sequence_from_one(count: str) -> str:
    """Return the integers 1 to ``count``; empty for 0, where ``sequence`` would count down."""
    return f"slice(sequence(0, {count}), 2, {count})"


def map_adjacent_pairs(values: str, body: str) -> str:
    """Evaluate ``body`` for each pair of adjacent elements, bound as ``earlier`` and ``later``."""
    return f"zip_with({drop_last(values)}, {drop_first(values)}, (earlier, later) -> {body})"


def differences(values: str) -> str:
    """Compute first differences: each element minus the previous one."""
    return map_adjacent_pairs(values, "later - earlier")


def where_positive(values: str, mask: str, term: str = "e") -> str:
    """Return ``term`` as a double for each element ``e`` whose ``mask`` entry ``gauge`` is > 0.

    Masking the rest with NaN and removing them is much cheaper than filtering an array of structs.
    """
    sentinel = "double('NaN')"
    masked = (
        f"zip_with({values}, {mask}, (e, gauge) -> if(gauge > 0, {term}, {sentinel}))"
    )
    return f"array_remove({masked}, {sentinel})"


def rates(deltas: str, intervals: str) -> str:
    """Divide each delta by its interval, skipping non-positive intervals."""
    return where_positive(deltas, intervals, "e / gauge")


def any_adjacent_pair(values: str, condition: str) -> str:
    """Check whether any adjacent pair satisfies ``condition`` (see ``map_adjacent_pairs``)."""
    return f"array_contains({map_adjacent_pairs(values, condition)}, true)"


def count_equal(values: str, value: str) -> str:
    """Count the elements equal to ``value``."""
    return f"bigint(size({values}) - size(array_remove({values}, {value})))"


def count_where(values: str, condition: str) -> str:
    """Count the elements that satisfy ``condition``, with each element bound as ``e``."""
    return f"bigint(size(filter({values}, e -> {condition})))"


def count_adjacent_pairs(values: str, condition: str) -> str:
    """Count the adjacent pairs that satisfy ``condition`` (see ``map_adjacent_pairs``)."""
    return f"bigint(size(array_remove({map_adjacent_pairs(values, condition)}, false)))"


def total(values: str, term: str = "e") -> str:
    """Return the sum of ``term`` over the elements ``e``, or 0 for an empty array."""
    return f"aggregate({values}, 0D, (so_far, e) -> so_far + {term})"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays."""
    return total(f"zip_with({left}, {right}, (p, q) -> p * q)")


def mean(values: str, term: str = "e") -> str:
    """Return the mean of ``term`` over the elements ``e``, or null for an empty array."""
    return f"try_divide({total(values, term)}, size({values}))"


def std(values: str, mean_col: str | None = None) -> str:
    """Compute the population standard deviation in two passes; exactly 0 for a constant series.

    Pass ``mean_col``, a column with the precomputed mean, to skip the first pass.
    """
    stddev = bind(
        "centre",
        mean_col or mean(values),
        f"sqrt({mean(values, 'pow(e - centre, 2D)')})",
    )
    return f"if(array_min({values}) = array_max({values}), 0D, {stddev})"


def median(values: str) -> str:
    """Return the exact interpolated median, or null for an empty array."""
    lower = "get(ranked, int((size(ranked) - 1) div 2))"
    upper = "get(ranked, int(size(ranked) div 2))"
    return bind("ranked", f"sort_array({values})", f"({lower} + {upper}) / 2")


def zero_if_below(value: str, below: float = NOISE_TOLERANCE) -> str:
    """Return ``value``, or 0 if its absolute value is less than ``below``."""
    return f"if(abs({value}) < {below!r}D, 0D, {value})"
