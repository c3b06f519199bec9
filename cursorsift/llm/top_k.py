"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor 2003).

Items are hash-partitioned into shards and queries into blocks; a task searches one (block, shard)
tile. The shard is sorted along every dimension. A query scans each list in the direction given by
its sign and scores the items it reads. The inner product with the values at the current depth is an
upper bound for unseen items, so the query stops once its k-th score exceeds it. The per-shard top-k
results are then merged. All arithmetic is on integers, so ties are exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cursorsift.operators.columns import derive, summarize
from cursorsift.sources.tables import stage_table

_SCORES_PER_BATCH = 2**21
_INT64_INFO = np.iinfo(np.int64)


def quantize(
    embeddings: DataFrame, scale: int, id_col: str, vector_col: str
) -> DataFrame:
    """Return (id, vector) with each component x as ``floor(scale * x)``, clamped to int64.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    is_valid = (
        f"forall({vector_col}, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    quantized_expr = f"transform({vector_col}, x -> floor({scale} * double(x)))"
    return embeddings.where(is_valid).selectExpr(
        f"bigint({id_col}) AS id", f"{quantized_expr} AS vector"
    )


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    has_value = np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``left @ right.T`` as int64, reserving the minimum as a missing-score sentinel."""
    products = left @ right.T
    if products.dtype == object:
        products = products.clip(-_INT64_INFO.max, _INT64_INFO.max)
    return products.astype(np.int64)


def _select_top_k(
    scores: np.ndarray, items: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top k scores and items, ordered by score descending, then by item."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    scores = scores[rows, columns]
    items = items[rows, columns]
    order = np.lexsort((items, ~scores, rows))
    top_indices = order[
        np.flatnonzero(np.diff(rows, prepend=-1))[:, None] + np.arange(k)
    ]
    return scores[top_indices], items[top_indices]


class SortedLists:
    """Per-dimension sorted index over ``items``. ``scored`` counts the inner products computed."""

    def __init__(self, items: np.ndarray):
        self._items = items
        ascending = np.argsort(items, axis=0, kind="stable").astype(np.int32)
        # List d sorts dimension d descending, for positive weights; list d + num_dims is ascending.
        self._lists = np.hstack([ascending[::-1], ascending])
        self._dimensions = np.tile(np.arange(items.shape[1]), 2)
        self.scored = 0

    def search(
        self, queries: np.ndarray, excluded_items: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top k scores and item indices, skipping its ``excluded_items`` entry.

        Active queries advance together, doubling the scan depth, and share candidates so that
        scoring is a single matrix product. Missing results have the minimum int64 as their score.
        """
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        top_scores = np.full((len(queries), k), _INT64_INFO.min)
        top_items = np.full((len(queries), k), -1)
        unseen = np.ones(len(self._items), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            scan_mask = (weights[active] != 0).any(axis=0)
            scan_mask[0] |= not scan_mask.any()
            next_depth = min(2 * depth + 1, len(self._items))
            scanned = np.zeros_like(unseen)
            scanned[self._lists[depth:next_depth, scan_mask]] = True
            candidates = np.flatnonzero(scanned & unseen)
            depth = next_depth
            unseen[candidates] = False

            scores = _inner_products(queries[active], self._items[candidates])
            scores[excluded_items[active, None] == candidates] = _INT64_INFO.min
            self.scored += scores.size
            top_scores[active], top_items[active] = _select_top_k(
                np.hstack([top_scores[active], scores]),
                np.hstack(
                    [top_items[active], np.broadcast_to(candidates, scores.shape)]
                ),
                k,
            )
            frontier = self._items[self._lists[depth - 1], self._dimensions]
            # An unseen item that equals the k-th score could still win the tie-break.
            active = active[
                top_scores[active, -1]
                <= _inner_products(weights[active], frontier[None])[:, 0]
            ]
        return top_scores, top_items


def _search_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(items):
        items = items.sort_by("id")
        query_ids = queries["id"].to_numpy()
        item_ids = items["id"].to_numpy()
        vector_arrays = [table["vector"].combine_chunks() for table in (queries, items)]
        num_dims = max(
            1, *(vectors.value_lengths().to_numpy().max() for vectors in vector_arrays)
        )
        query_matrix, item_matrix = (
            _to_matrix(vectors, num_dims) for vectors in vector_arrays
        )
        # Doubles are fast and exact below 2**53. Fall back to Python integers for larger values.
        dtype = (
            float
            if int(num_dims) * _max_abs(query_matrix) * _max_abs(item_matrix) < 2**53
            else object
        )
        sorted_lists = SortedLists(item_matrix.astype(dtype))

        positions = np.searchsorted(item_ids, query_ids).clip(max=len(items) - 1)
        self_matches = np.where(item_ids[positions] == query_ids, positions, -1)
        batch_size = max(1, _SCORES_PER_BATCH // (len(items) + k))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            scores, item_indices = sorted_lists.search(
                query_matrix[batch].astype(dtype), self_matches[batch], k
            )
            has_score = scores > _INT64_INFO.min
            matched_query_ids = query_ids[batch][np.nonzero(has_score)[0]]
            results.append(
                np.stack(
                    [
                        matched_query_ids,
                        item_ids[item_indices[has_score]],
                        scores[has_score],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "item_id", "score"])


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    deduplicated = summarize(
        vectors.dropna(subset=["id", "vector"]), ["id"], vector="min(vector)"
    )
    typed = deduplicated.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    return stage_table(typed, "vectors")


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, tile_rows: int = 2**15
) -> DataFrame:
    """Return (query_id, rank, item_id, score) for up to k highest inner products per query.

    Both inputs need an ``id`` and an integer ``vector``, as returned by ``quantize``. Self-matches
    by id are excluded, and ties go to the smaller item id. ``tile_rows`` approximately caps the
    rows a task holds from each input and does not affect the result.

    Rows with a null id or vector are dropped, and duplicate ids keep the minimum vector. Shorter
    vectors, including empty ones, are zero-padded. Scores are clamped to the int64 range. If either
    input is empty, no rows are returned. Other columns are ignored.
    """
    queries = _deduplicate_by_id(queries)
    items = _deduplicate_by_id(items)
    num_items = items.count()
    num_cores = items.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(queries.count() / tile_rows))
    num_shards = max(
        1,
        math.ceil(num_items / tile_rows),
        min(num_cores // num_blocks, num_items // 1024),
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        replicated = df.selectExpr(
            f"int(pmod(xxhash64(id), {num_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            "id",
            "vector",
        )
        return replicated.groupBy("block", "shard")

    tiles = group_by_tile(queries, "block", num_blocks, "shard", num_shards).cogroup(
        group_by_tile(items, "shard", num_shards, "block", num_blocks)
    )
    schema = "query_id long, item_id long, score long"
    candidates = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k), schema
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id)"
    ranked = derive(candidates, rank=rank_expr)
    return ranked.where(f"rank <= {k}").select("query_id", "rank", "item_id", "score")
