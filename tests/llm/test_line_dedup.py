"""Test deduplication of three-line windows against known results and a sequential reference."""

import random

from cursorsift.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.comparison import assert_same_rows, get_physical_plan, tuples
from tests.llm.corpus import (
    CLASHING_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    with_clashing_columns,
)


def reference_line_dedup(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            indices, contents = zip(*window)
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        results.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
    return results


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\r\n\nb\nc\nd\ny\nb\nc\nd\n"),
        (3, "a\nb\nz"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    assert sorted(tuples(dedup_lines(make_documents(spark, rows)))) == [
        (1, "a\nb\nc\nd", [], 0),
        (2, "x\ny\n", [{"first": 1, "last": 5}, {"first": 7, "last": 9}], 8),
        (3, "a\nb\nz", [], 0),
        (4, "p\nq\nr", [{"first": 3, "last": 5}], 3),
    ]


def test_skewed_input_matches_reference_without_python_udfs(spark, many_partitions):
    rng = random.Random(0)
    lines = [*"abcdefghij", "", " a ", "top\nof\npage"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(400)]
    result = dedup_lines(make_documents(spark, enumerate(texts)))

    assert sorted(tuples(result.select("doc_id", "text"))) == list(
        enumerate(reference_line_dedup(texts))
    )
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    overlapping_rows = [
        (None, "a\nb\nc"),
        (-5, "a\nb\nc\nd"),
        (-5, "a\nb\nc\nd"),
        (50, f"{LONG_TEXT}\nend"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS + overlapping_rows)
    )
    result = dedup_lines(docs.selectExpr("*", "'stale' AS removed_lines"))

    expected = [(*row, 0) for row in [*EDGE_CASE_DOCUMENTS, overlapping_rows[0]]]
    expected += [(-5, "d", 3), (-5, "d", 3), (50, "end", 12_000)]
    assert result.columns == [*docs.columns, "removed_spans", "removed_lines"]
    assert_same_rows(
        tuples(result.drop("removed_spans")),
        [
            (doc_id, text, *CLASHING_NAMES, n_removed)
            for doc_id, text, n_removed in expected
        ],
    )


def test_drops_rows_emptied_by_dedup_and_updates_n_chars(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, "a\nb\nc\nrest"), (4, ""), (5, None)]
    docs = make_documents(spark, rows).selectExpr("*", "99L AS n_chars")
    expected = [(1, "a\nb\nc", 99), (3, "rest", 4), (4, "", 99), (5, None, 99)]
    assert sorted(tuples(drop_repeated_lines(docs))) == expected


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
