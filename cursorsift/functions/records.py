"""SQL expressions that validate, decode and encode attempts as text records.

A record is ``id points target``, followed by a label in the training set::

    101 10,50,5;20,50,15;18,52,40; 17.5,9 1
"""

from cursorsift.functions.arrays import bind

# Patterns for the four fields. The possessive `*+` lets the regex engine loop instead of
# recursing, which avoids a stack overflow on long point lists.
_INTEGER = "-?[0-9]{1,9}"
_POINT = f"{_INTEGER},{_INTEGER},{_INTEGER}"
_NUMBER = f"{_INTEGER}(?:[.][0-9]+)?"
ID_PATTERN = "[0-9]{1,18}"
POINTS_PATTERN = f"{_POINT}(?:;{_POINT})*+;?"
TARGET_PATTERN = f"{_NUMBER},{_NUMBER}"
LABEL_PATTERN = "[01]"

ID_FIELD = "substring_index(line, ' ', 1)"
POINTS_FIELD = "get(split(line, ' '), 1)"
TARGET_FIELD = "get(split(line, ' '), 2)"
LABEL_FIELD = "get(split(line, ' '), 3)"

RECORD_ID = f"try_cast({ID_FIELD} AS bigint)"
STRIP_TRAILING_CR = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
IS_BLANK = r"(line IS NULL OR (ltrim(' \r', line) = '' AND line RLIKE r'\A *\r?\z'))"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches ``pattern``."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def first_format_error(is_labeled: str) -> str:
    """Return the first format error in ``line``, or null if it is valid.

    ``is_labeled`` is a SQL condition for whether the line must end with a label. Valid lines need
    a single regex match; only malformed lines are checked field by field.
    """
    unlabeled_pattern = f"{ID_PATTERN} {POINTS_PATTERN} {TARGET_PATTERN}"
    labeled_pattern = f"{unlabeled_pattern} {LABEL_PATTERN}"
    return f"""CASE
        WHEN if({is_labeled}, {matches("line", labeled_pattern)}, {matches("line", unlabeled_pattern)})
            THEN NULL
        WHEN size(split(line, ' ')) != if({is_labeled}, 4, 3) THEN 'field_count'
        WHEN NOT {matches(ID_FIELD, ID_PATTERN)} THEN 'bad_id'
        WHEN {matches(POINTS_FIELD, ";*")} THEN 'no_points'
        WHEN NOT {matches(POINTS_FIELD, POINTS_PATTERN)} THEN 'bad_point'
        WHEN NOT {matches(TARGET_FIELD, TARGET_PATTERN)} THEN 'bad_target'
        ELSE 'bad_label'
    END"""


def decode_points(text: str) -> str:
    """Parse a well-formed ``x,y,t;x,y,t;`` string into points, preserving their order.

    Replacing semicolons with brackets yields JSON, which is faster to parse in Spark than to split.
    A trailing semicolon leaves an empty entry; dropping it is cheaper than trimming the string.
    """
    json_text = f"'[[' || replace({text}, ';', '],[') || ']]'"
    options = "map('allowNumericLeadingZeros', 'true')"
    entries = f"from_json({json_text}, 'array<array<int>>', {options})"
    triples = f"array_remove({entries}, CAST(array() AS array<int>))"
    return f"transform({triples}, p -> struct(p[0] AS x, p[1] AS y, bigint(p[2]) AS t))"


def decode_target(text: str, axis: str) -> str:
    """Parse the ``x`` or ``y`` coordinate from a well-formed target pair."""
    return (
        f"try_cast(substring_index({text}, ',', {1 if axis == 'x' else -1}) AS double)"
    )


def encode_points(path: str) -> str:
    """Serialize a path as ``x,y,t;x,y,t;``."""
    return (
        f"array_join(transform({path}, p -> concat(p.x, ',', p.y, ',', p.t, ';')), '')"
    )


def format_decimal(value: str) -> str:
    """Format the finite double ``value`` as the shortest round-trip string without an exponent."""
    candidates = f"transform(sequence(0, 16), places -> format_string('%.' || places || 'e', abs({value})))"
    shortest = f"get(filter({candidates}, text -> double(text) = abs({value})), 0)"
    digits = "replace(substring_index(scientific, 'e', 1), '.', '')"
    decimal_pos = "(int(substring_index(scientific, 'e', -1)) + 1)"
    fixed_point = f"""CASE
        WHEN {decimal_pos} <= 0 THEN '0.' || repeat('0', -{decimal_pos}) || {digits}
        WHEN {decimal_pos} >= length({digits}) THEN rpad({digits}, {decimal_pos}, '0')
        ELSE left({digits}, {decimal_pos}) || '.' || substring({digits}, {decimal_pos} + 1)
    END"""
    return f"""CASE
        WHEN abs({value}) < 1e15 AND {value} = rint({value}) THEN string(bigint({value}))
        WHEN {matches(f"string({value})", "-?[0-9.]{1,16}")} THEN string({value})
        ELSE if({value} < 0, '-', '') || {bind("scientific", shortest, fixed_point)}
    END"""
