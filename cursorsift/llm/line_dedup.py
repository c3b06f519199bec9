"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only.

Every window of consecutive lines is hashed. Of equal windows the first in the corpus stays, and the
lines that the others cover are merged into spans and cut out. Only hashes take part in the search,
and it is salted, so a window that a third of the corpus shares is no hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, length, size, when

from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import with_group_totals
from cursorsift.sources.tables import stage_table

# Orders documents, and tells apart rows that share an id or have none.
_DOCUMENT_KEY = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash) AS document"
)
_LINES = r"split(text, '\n')"
_TRIMMED_LINE = r"btrim(line, ' \t\r\u000B\u000C\u00A0')"


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """(document, first, last, key_a, key_b): each window's line numbers and its 128-bit hash."""
    hashed = f"transform({_LINES}, (line, i) -> struct(i AS number, xxhash64({_TRIMMED_LINE}) AS hash))"
    filled = docs.selectExpr(
        _DOCUMENT_KEY, f"filter({hashed}, x -> x.hash != xxhash64('')) AS lines"
    )
    hashes = [f"lines[i + {step}].hash" for step in range(width)]
    window = f"""struct(
        line.number AS first, lines[i + {width - 1}].number AS last,
        xxhash64({", ".join(hashes)}) AS key_a, xxhash64(1, {", ".join(hashes[::-1])}) AS key_b
    )"""
    openers = f"slice(lines, 1, greatest(size(lines) - {width - 1}, 0))"
    return filled.selectExpr(
        "document", f"inline(transform({openers}, (line, i) -> {window}))"
    )


def _find_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """(document, spans): the merged line ranges that later occurrences of a window cover."""
    windows = stage_table(_hash_line_windows(docs, width), "line-windows")
    place = "struct(document, first)"
    ranked = with_group_totals(
        windows, ["key_a", "key_b"], place, original=("min", place)
    )
    covered = summarize(
        ranked.where(f"{place} > original"),
        ["document"],
        later="sort_array(collect_set(struct(first, last)))",
    )
    opening = "filter(later, (w, i) -> i = 0 OR w.first > get(later, i - 1).last + 1)"
    closing = "filter(later, (w, i) -> i = size(later) - 1 OR get(later, i + 1).first > w.last + 1)"
    spans = f"zip_with({opening}, {closing}, (a, b) -> struct(a.first AS first, b.last AS last))"
    return covered.selectExpr("document", f"{spans} AS spans")


def _remove_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """(row, spans): each whole row as a struct, with these spans cut out of its text."""
    keyed = docs.selectExpr(_DOCUMENT_KEY, "struct(*) AS row")
    # A hash join spares sorting the texts; the spans are a small fraction of their size.
    spans = _find_repeated_spans(docs, width).hint("shuffle_hash")
    joined = keyed.join(spans, "document", "left").selectExpr(
        "row", "row.text AS text", "coalesce(spans, array()) AS spans"
    )
    split = derive(joined, lines=f"if(size(spans) > 0, {_LINES}, NULL)")
    between_spans = """flatten(zip_with(
        concat(array(0), transform(spans, span -> span.last + 1)),
        concat(spans.first, array(size(lines))),
        (begin, stop) -> slice(lines, begin + 1, stop - begin)
    ))"""
    text = expr(rf"if(lines IS NULL, text, array_join({between_spans}, '\n'))")
    return split.select(split.row.withField("text", text).alias("row"), "spans")


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Every row with its repeated lines cut out of ``text``, plus two columns on what went.

    ``removed_spans`` lists the ranges (first, last) of removed lines, numbered from 0, and
    ``removed_lines`` counts them. They replace input columns of those names.

    Lines end at LF and are compared without the white space around them. Blank lines are no part
    of a window, and go only from inside one. The first occurrence is the one with the least
    ``doc_id``, null first, and then the least line number, so repeats within a text go too. Rows
    that share an id are ordered by a hash of their text; if that is equal too, they are one
    document and get the same result. A null text, or one of fewer than ``window_lines`` lines,
    stays as it is. The work is linear in the length of a text. An empty table gives no rows.
    """
    return _remove_repeated_spans(
        docs.drop("removed_spans", "removed_lines"), window_lines
    ).selectExpr(
        "row.*",
        "spans AS removed_spans",
        "aggregate(spans, 0L, (n, span) -> n + span.last - span.first + 1) AS removed_lines",
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """The texts of ``dedup_lines`` in the input's columns, less the rows that it leaves blank.

    If there is a column ``n_chars``, it follows a shortened text.
    """
    cut = _remove_repeated_spans(docs, window_lines)
    shortened = size(cut.spans) > 0
    row = cut.row
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(shortened, length(row.text)).otherwise(row.n_chars)
        )
    # A filter would be moved below the cut and repeat it; a generator of one row or none is not.
    return cut.select(inline(when(~shortened | cut.row.text.rlike(r"\S"), array(row))))
