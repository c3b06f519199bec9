"""Nearest-neighbour search over labelled attempt shapes, using an inverted file (IVF) index.

The pivots are a hash sample of the labelled shapes, so they follow the density of the data. Their
count grows with the square root of the shape count. Each labelled shape is assigned to its nearest
pivot's bucket, and each query *probes* only the buckets of its nearest pivots. The number of probes
is calibrated by running an exact search on a sample of the queries.

The nearest pivots are always found exactly, with ties broken by lowest id. Broadcasting the pivots
or searching them in blocks therefore changes the query plan but never the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cursorsift.functions.attempts import IS_LABELED
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.shapes import with_shape
from cursorsift.operators.skew import salted_join
from cursorsift.operators.tiles import (
    split_large_buckets,
    search_tiles,
    to_vector_matrix,
)
from cursorsift.sources.storage import materialize
from cursorsift.sources.tables import empty_table

NEIGHBORS = 5

_MIN_PIVOTS = 32
_DISTANCES_PER_CHUNK = 2**19
_MATCH_SCHEMA = "id bigint, neighbor_id bigint, distance double"


def _pair_distances(
    queries: np.ndarray, items: np.ndarray, rows: np.ndarray, columns: np.ndarray
):
    """Compute each pair's distance in chunks, since ties can make every pair a candidate."""
    distances = np.empty(len(rows))
    chunk_size = max(_DISTANCES_PER_CHUNK // items.shape[1], 1)
    for chunk in (slice(i, i + chunk_size) for i in range(0, len(rows), chunk_size)):
        distances[chunk] = np.linalg.norm(
            items[columns[chunk]] - queries[rows[chunk]], axis=1
        )
    return distances


def _find_k_nearest(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest items, grouped by query and sorted by distance, then id.

    A matrix product selects the candidates, allowing for rounding error. Their distances are then
    recomputed directly to avoid floating-point cancellation.
    """
    item_vecs = to_vector_matrix(items)
    item_ids = items["id"].to_numpy()
    query_vecs = to_vector_matrix(queries, width=item_vecs.shape[1])
    k = min(k, len(item_vecs))
    centre = np.median(item_vecs, axis=0)
    centred_items = item_vecs - centre
    squared_norms = (centred_items**2).sum(axis=1)

    ids = np.empty((len(query_vecs), k), np.int64)
    distances = np.empty((len(query_vecs), k))
    chunk_size = max(
        _DISTANCES_PER_CHUNK // max(len(item_vecs), k * item_vecs.shape[1]), 1
    )
    for chunk in (
        slice(i, i + chunk_size) for i in range(0, len(query_vecs), chunk_size)
    ):
        centred_queries = query_vecs[chunk] - centre
        approx = squared_norms - 2 * centred_queries @ centred_items.T
        error_margin = 1e-12 * (
            squared_norms + (centred_queries**2).sum(axis=1, keepdims=True)
        )
        upper_bound = np.partition(approx + error_margin, k - 1, axis=1)[:, k - 1, None]
        rows, columns = np.nonzero(approx - error_margin <= upper_bound)
        exact = _pair_distances(query_vecs[chunk], item_vecs, rows, columns)
        order = np.lexsort((item_ids[columns], exact, rows))
        top_k = order[
            np.searchsorted(rows, np.arange(len(centred_queries)))[:, None]
            + np.arange(k)
        ]
        ids[chunk], distances[chunk] = item_ids[columns[top_k]], exact[top_k]

    query_ids = np.repeat(queries["id"].to_numpy(), k)
    return pa.table(
        {"id": query_ids, "neighbor_id": ids.ravel(), "distance": distances.ravel()}
    )


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id)"
    return derive(matches, neighbor_no=rank).where(f"neighbor_no <= {k}")


def _search_exact(queries: pa.Table, items: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest items for a small set of queries in one pass over the items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _find_k_nearest(queries, pa.table(batch), k).to_batches()

    return _keep_top_k(items.mapInArrow(search, _MATCH_SCHEMA), k)


def _search_buckets(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest items within each query's buckets."""

    def search(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        return _find_k_nearest(tile_queries, tile_items, k)

    return _keep_top_k(search_tiles(queries, items, search, _MATCH_SCHEMA), k)


@dataclass(frozen=True)
class PivotSearch:
    """Approximate nearest-neighbour search between two tables of (id, vector).

    Uses the fewest probes that achieve the target ``recall`` on a hash sample of ``trial_queries``
    queries. An index of N items has about ``pivot_factor * sqrt(N)`` pivots.
    """

    recall: float = 0.98
    trial_queries: int = 256
    pivot_factor: float = 1.0
    # At 512 bytes per shape, this keeps the broadcast within 32 MB.
    max_broadcast_pivots: int = 2**16

    def nearest(self, queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
        """Return (id, neighbor_id, distance, neighbor_no): ``k`` items per query (all if fewer)."""
        n_items = items.count()
        sample = queries.orderBy(xxhash64("id")).limit(self.trial_queries).toArrow()
        if not n_items or not sample.num_rows:
            return _keep_top_k(empty_table(items.sparkSession, _MATCH_SCHEMA), k)

        pivot_fraction = (
            max(self.pivot_factor * math.sqrt(n_items), _MIN_PIVOTS) / n_items
        )
        is_pivot = (
            f"shiftrightunsigned(xxhash64(id), 11) / pow(2, 53) < {pivot_fraction!r}D"
        )
        pivots = materialize(items.where(is_pivot))

        # Assign each pivot to its own bucket, so none is empty and k probes always yield k items.
        bucket = f"if({is_pivot}, id, files[0]) AS bucket"
        index = split_large_buckets(
            self._with_files(items, pivots, 1).selectExpr("id", "vector", bucket)
        )
        routed = self._with_files(
            queries, pivots, max(self._probes(sample, index, pivots, k), k)
        )
        probes = split_large_buckets(
            routed.selectExpr("id", "vector", "explode_outer(files) AS bucket")
        )
        return _search_buckets(probes, index, k)

    def _probes(
        self, sample: pa.Table, index: DataFrame, pivots: DataFrame, k: int
    ) -> int:
        """Return the minimum probe count that achieves the target recall on the sample queries."""
        true_buckets = _search_exact(
            sample, index.selectExpr("bucket AS id", "vector"), k
        )
        expected = materialize(true_buckets.select("id", "neighbor_id"))
        depth = 256
        while True:
            ranks = expected.join(
                _search_exact(sample, pivots, depth), expected.columns, "left"
            )
            order_by = f"WITHIN GROUP (ORDER BY coalesce(neighbor_no, {depth + 1}))"
            (n_probes,) = ranks.selectExpr(
                f"percentile_disc({self.recall!r}) {order_by}"
            ).first()
            if n_probes <= depth:
                return int(n_probes)
            depth *= 4

    def _with_files(self, df: DataFrame, pivots: DataFrame, k: int) -> DataFrame:
        """Add ``files``: the ids of each row's ``k`` nearest pivots, nearest first."""
        if pivots.count() > self.max_broadcast_pivots:
            blocks = (
                split_large_buckets(derive(side, bucket="0")) for side in (df, pivots)
            )
            sorted_ids = (
                "sort_array(collect_list(struct(neighbor_no, neighbor_id))).neighbor_id"
            )
            return df.join(
                summarize(_search_buckets(*blocks, k), ["id"], files=sorted_ids), "id"
            )

        pivots_bc = df.sparkSession.sparkContext.broadcast(pivots.toArrow())

        def assign_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                ids = _find_k_nearest(pa.table(batch), pivots_bc.value, k)[
                    "neighbor_id"
                ].combine_chunks()
                buckets = pa.FixedSizeListArray.from_arrays(ids, len(ids) // len(batch))
                yield batch.append_column("files", buckets.cast(pa.list_(pa.int64())))

        return df.mapInArrow(
            assign_pivots, "id bigint, vector array<double>, files array<bigint>"
        )


def nearest_labeled_paths(
    attempts: DataFrame, k: int = NEIGHBORS, search: PivotSearch = PivotSearch()
) -> DataFrame:
    """For each unlabelled attempt, return ``k`` labelled attempts of similar shape, nearest first.

    Distances are exact. A true neighbour is missed only if its bucket was not probed.
    """
    shapes = materialize(
        with_shape(attempts, ["traj_id", "label"]).selectExpr(
            "traj_id AS id", "label", "shape.x || shape.y AS vector"
        )
    )
    labeled = shapes.where(IS_LABELED)
    queries = shapes.where(f"({IS_LABELED}) IS NOT TRUE").select("id", "vector")

    # Identical shapes are equidistant from any query, so at most k duplicates are needed.
    ranked = derive(
        labeled, copy_no="row_number() OVER (PARTITION BY vector ORDER BY id)"
    )
    items = materialize(ranked.where(f"copy_no <= {k}").select("id", "vector"))

    neighbors = materialize(search.nearest(queries, items, k))
    labels = labeled.selectExpr("id AS neighbor_id", "label AS neighbor_label")
    return salted_join(neighbors, labels, ["neighbor_id"], spread_by="id").selectExpr(
        "id AS traj_id", "neighbor_no", "neighbor_id", "neighbor_label", "distance"
    )
