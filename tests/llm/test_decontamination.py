"""Tests for spaced seeds and overlap detection, checked against brute-force alignment."""

import random
from itertools import combinations

from cursorsift.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from tests.comparison import assert_same_rows, tuples
from tests.llm.corpus import (
    CLASHING_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

RULE = OverlapRule()


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(text: str, item: str):
    doc_words, item_words = text.split(), item.split()
    min_matches = min(len(item_words), RULE.min_matches)
    for shift in (
        range(-len(item_words), len(doc_words))
        if len(item_words) >= RULE.min_item_words
        else ()
    ):
        aligned_positions = range(
            max(-shift, 0), min(len(item_words), len(doc_words) - shift)
        )
        matches = [
            i for i in aligned_positions if item_words[i] == doc_words[i + shift]
        ]
        windows = [
            (a, b)
            for a, b in zip(matches, matches[min_matches - 1 :])
            if b - a < RULE.window
        ]
        if windows:
            start, end = windows[0][0], windows[-1][1]
            yield start + shift, start, end - start + 1, sum(
                start <= i <= end for i in matches
            )


def test_seed_masks_cover_all_allowed_substitutions():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in RULE.masks
        for start in range(RULE.window - len(mask) + 1)
    ]
    for substitutions in combinations(
        range(RULE.window), RULE.window - RULE.min_matches
    ):
        assert any(positions.isdisjoint(substitutions) for positions in placements)


def test_overlap_tolerates_changes_to_case_punctuation_and_every_sixth_word(spark):
    item_words = random_text(1, 29).split()
    edited = [
        "other" if i % 6 == 5 else word.upper() for i, word in enumerate(item_words)
    ]
    rows = [
        (1, "Two words: " + ",\n".join(edited)),
        (2, " ".join(item_words[:12])),
        (3, random_text(2, 99)),
    ]
    overlaps = find_overlaps(
        make_documents(spark, rows), make_benchmark(spark, [(7, " ".join(item_words))])
    )
    assert tuples(overlaps) == [(1, 7, 2, 0, 29, 25)]


def test_overlaps_in_edited_excerpts_match_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("cursorsift.operators.skew.MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    items = [random_text(n, size) for n, size in enumerate([5, 8, 12, 13, 20, 40, 60])]
    texts = []
    for n in range(150):
        excerpt = rng.choice(items).split()[rng.choice([0, 0, 4]) :]
        edited = [word if rng.random() > n / 400 else "x" for word in excerpt]
        texts.append(
            " ".join(
                [random_text(100 + n, n % 3), *edited, random_text(300 + n, n % 4)]
            )
        )

    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(text, item)
    ]
    assert 40 < len(expected) < 120
    overlaps = find_overlaps(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert_same_rows(tuples(overlaps), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = random_text(1, 20)
    contaminated_rows = [
        (None, item),
        (8, item),
        (20, item),
        (20, item),
        (21, f"{LONG_TEXT} {item}"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    )
    edge_case_items = [(None, item), (None, item), (2, None), (3, "")]
    items = with_clashing_columns(make_benchmark(spark, edge_case_items))

    expected = [
        (doc_id, None, len(text.split()) - 20, 0, 20, 20)
        for doc_id, text in contaminated_rows
    ]
    assert_same_rows(tuples(find_overlaps(docs, items)), expected)
    clean_rows = [(*row, *CLASHING_NAMES) for row in EDGE_CASE_DOCUMENTS]
    assert_same_rows(tuples(drop_contaminated(docs, items)), clean_rows)


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(1, 20))]
    assert find_overlaps(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    assert (
        tuples(
            drop_contaminated(make_documents(spark, rows), make_benchmark(spark, []))
        )
        == rows
    )
