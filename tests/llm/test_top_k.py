"""Test top-k search with the threshold algorithm against brute-force scoring."""

import numpy as np
import pytest

from cursorsift.llm.top_k import SortedLists, quantize, top_inner_products
from cursorsift.sources.tables import small_table
from tests.comparison import assert_same_rows, get_physical_plan, tuples

INT64_MAX = 2**63 - 1


def make_vectors(spark, rows):
    df = small_table(spark, rows, "id long, vector array<long>")
    return df.selectExpr(
        "*", "'x' AS score", "'x' AS rank", "'x' AS shard", "'x' AS block"
    )


def brute_force_top_k(queries, items, k):
    for query_id, query in queries:
        products = [
            (sum(a * b for a, b in zip(query, item)), item_id)
            for item_id, item in items
        ]
        ranked = sorted(
            (max(min(-s, INT64_MAX), -INT64_MAX), i)
            for s, i in products
            if i != query_id
        )
        yield from (
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(ranked[:k], 1)
        )


def test_search_terminates_early_with_exact_results():
    rng = np.random.default_rng(0)
    items, queries = (rng.normal(0, 100, (n, 3)).round() for n in (20_000, 8))
    sorted_lists = SortedLists(items)
    scores, indices = sorted_lists.search(queries, np.full(8, -1), k=5)

    products = queries @ items.T
    assert (indices == np.argsort(-products, axis=1, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(products, indices, axis=1)).all()
    assert sorted_lists.scored < products.size / 5


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 10_000), (2, 25), (16, 100)])
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, many_partitions, width, tile_rows
):
    matrix = np.random.default_rng(width).integers(-4, 5, (600, width))
    matrix[::3] = matrix[0]
    items = list(enumerate(matrix.tolist(), -20))
    result = top_inner_products(
        make_vectors(spark, items[::10]), make_vectors(spark, items), 7, tile_rows
    )
    assert_same_rows(tuples(result), brute_force_top_k(items[::10], items, 7))
    assert "Cartesian" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [5, -1, 9]),
        (5, [2**62, 1]),
        (6, [2**30 + 1]),
    ]
    df = make_vectors(
        spark, [*valid_rows, (1, [1, 2]), (4, [6]), (None, [9, 9]), (7, None)]
    )
    assert_same_rows(
        tuples(top_inner_products(df, df, 9)),
        brute_force_top_k(valid_rows, valid_rows, 9),
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.01, 3e38]),
        (2, None),
        (3, [None]),
        (4, [np.nan]),
        (5, [1, -np.inf]),
    ]
    df = small_table(spark, rows, "vec_id long, embedding array<float>")
    assert tuples(quantize(df, 64, "vec_id", "embedding")) == [(1, [32, -1, INT64_MAX])]


def test_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    single_row_df = make_vectors(spark, [(1, [1])])
    empty_df = make_vectors(spark, [])
    for queries, items in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries, items, 3).isEmpty()
