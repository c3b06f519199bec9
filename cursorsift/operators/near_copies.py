"""Detect replays disguised by slight jitter or altered timing.

Two paths with the same number of points are *near duplicates* if, after translating both to the
origin, no pair of corresponding points differs by more than a tolerance in x or in y. The search
has no false negatives and never enumerates all pairs:

1. Deduplicate exact copies by digest, keeping one representative per group.
2. Bucket paths by their length and by the grid cell of a few landmark points.
3. Search for a match within each path's own part of its bucket. Nearly all paths in a cluster of
   jittered copies are matched here, regardless of the cluster's size.
4. For unmatched paths only, search the other parts and the buckets of cells within the tolerance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cursorsift.functions.attempts import PATH
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.replays import MIN_POINTS, digest, relative_to_first
from cursorsift.operators.skew import with_group_totals
from cursorsift.operators.tiles import (
    split_large_buckets,
    search_tiles,
    to_vector_matrix,
)
from cursorsift.sources.storage import materialize

TOLERANCE = 12

# Target number of paths per bucket; determines the number of buckets per path length.
BUCKET_SIZE = 20_000

# Landmark positions along a path, in quarters of its length.
_LANDMARKS = (1, 2, 3, 4)

# At this cell width, a path lies within the tolerance of about six cells.
_CELL_WIDTH_IN_TOLERANCES = 8

_LEAF_SIZE = 64
_SPOT_CHECKS = 12
_MATCH_SCHEMA = "traj_id bigint, match_id bigint, max_gap bigint"


def _buckets_within(radius: int, tolerance: int, buckets_per_length: int) -> str:
    """Build an expression for the buckets of all cells within ``radius`` of a path's landmarks."""
    width = max(_CELL_WIDTH_IN_TOLERANCES * tolerance, 1)
    cells = "array(0L)"
    for axis in (0, 1):
        for quarters in _LANDMARKS:
            coord = f"bigint(vector[int({axis} * length + (length - 1L) * {quarters} div 4)])"
            # Centre the cells on 0, where the coordinates of horizontal paths are concentrated.
            low, high = (
                f"floor(({coord} {sign} {radius}) / {width} + 0.5D)" for sign in "-+"
            )
            subcells = (
                f"transform(sequence({low}, {high}), step -> xxhash64(cell, step))"
            )
            cells = f"flatten(transform({cells}, cell -> {subcells}))"
    bucket = f"length * {buckets_per_length}L + pmod(cell, {buckets_per_length})"
    return f"array_distinct(transform({cells}, cell -> {bucket}))"


def _find_matches(queries: pa.Table, items: pa.Table, tolerance: int) -> pa.Table:
    """Find one near duplicate per query, if any, with a k-d tree split on the max-variance axis.

    A query descends only into subtrees within its tolerance and stops at its first match.
    """
    item_vecs = to_vector_matrix(items).astype(np.int64)
    query_vecs = to_vector_matrix(queries, width=item_vecs.shape[1]).astype(np.int64)
    query_ids = queries["id"].to_numpy()
    item_ids = items["id"].to_numpy()
    match_ids = np.zeros(len(query_vecs), np.int64)
    gaps = np.full(len(query_vecs), tolerance + 1)
    prefilter_axes = np.linspace(
        0, item_vecs.shape[1] - 1, _SPOT_CHECKS + 1, dtype=int
    )[1:]

    def search_leaf(query_idx: np.ndarray, item_idx: np.ndarray) -> None:
        mask = query_ids[query_idx] != item_ids[item_idx, None]
        for axis in prefilter_axes:
            mask &= (
                np.abs(query_vecs[query_idx, axis] - item_vecs[item_idx, axis, None])
                <= tolerance
            )
        for row in np.flatnonzero(mask.any(axis=1)):
            candidates = query_idx[mask[row] & (gaps[query_idx] > tolerance)]
            gaps[candidates] = np.abs(
                query_vecs[candidates] - item_vecs[item_idx[row]]
            ).max(axis=1)
            match_ids[candidates] = item_ids[item_idx[row]]

    stack = [(np.arange(len(query_vecs)), np.argsort(item_ids))]
    while stack:
        query_idx, item_idx = stack.pop()
        query_idx = query_idx[gaps[query_idx] > tolerance]
        if len(item_idx) <= _LEAF_SIZE or not len(query_idx):
            search_leaf(query_idx, item_idx)
            continue
        axis = item_vecs[item_idx].var(axis=0).argmax()
        order = item_idx[np.argsort(item_vecs[item_idx, axis])]
        coords = query_vecs[query_idx, axis]
        for half in np.array_split(order, 2):
            low, high = item_vecs[half[[0, -1]], axis]
            stack.append(
                (
                    query_idx[
                        (coords >= low - tolerance) & (coords <= high + tolerance)
                    ],
                    half,
                )
            )

    result = {"traj_id": query_ids, "match_id": match_ids, "max_gap": gaps}
    return pa.table(result).filter(gaps <= tolerance)


def _find_near_duplicates(
    vectors: DataFrame, tolerance: int, n_buckets: int
) -> DataFrame:
    """Match rows flagged ``seeking`` against all rows, using ``n_buckets`` per path length."""

    def search(queries: pa.Table, items: pa.Table) -> pa.Table:
        return _find_matches(queries, items, tolerance)

    def search_within_part(part: pa.Table) -> pa.Table:
        return search(part.filter(part["seeking"]), part)

    bucketed = split_large_buckets(
        derive(vectors, bucket=f"{_buckets_within(0, tolerance, n_buckets)}[0]")
    )
    local_matches = materialize(
        bucketed.groupBy("bucket", "part").applyInArrow(
            search_within_part, _MATCH_SCHEMA
        )
    )

    # Buckets are split only at shuffle partition boundaries, which bounds this table's size.
    split_buckets = summarize(
        bucketed, ["bucket"], is_split="min(part) < max(part)"
    ).where("is_split")
    query_df = bucketed.where("seeking").join(
        broadcast(split_buckets), "bucket", "left"
    )
    nearby_buckets = _buckets_within(tolerance, tolerance, n_buckets)
    probe_buckets = f"filter({nearby_buckets}, other -> other != bucket OR is_split)"
    probes = query_df.selectExpr("id", "vector", f"explode({probe_buckets}) AS bucket")
    unmatched = probes.join(
        local_matches.selectExpr("traj_id AS id"), "id", "left_anti"
    )

    probe_matches = search_tiles(
        split_large_buckets(unmatched), bucketed, search, _MATCH_SCHEMA
    )
    closest = summarize(
        probe_matches, ["traj_id"], best="min(struct(max_gap, match_id))"
    )
    return local_matches.unionByName(closest.select("traj_id", "best.*"))


def find_near_replays(
    attempts: DataFrame, tolerance: int = TOLERANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """For each attempt with a near duplicate, return one match and the maximum coordinate gap."""
    paths = attempts.selectExpr("traj_id AS id", f"{PATH} AS path")
    offsets = derive(
        paths.where(f"size(path) >= {MIN_POINTS}"),
        length="size(path)",
        vector=f"{relative_to_first('path.x')} || {relative_to_first('path.y')}",
    )
    vectors = materialize(derive(offsets.drop("path"), digest=digest("vector")))
    duplicates = materialize(
        with_group_totals(
            vectors.select("id", "digest"),
            ["digest"],
            spread_by="id",
            eldest=("min", "id"),
            youngest=("max", "id"),
        ).where("eldest < youngest")
    )
    exact_matches = duplicates.selectExpr(
        "id AS traj_id",
        "if(id = eldest, youngest, eldest) AS match_id",
        "0L AS max_gap",
    )

    deduplicated = (
        vectors.join(duplicates.select("id", "eldest"), "id", "left")
        .where("eldest IS NULL OR eldest = id")
        .selectExpr("id", "length", "vector", "eldest IS NULL AS seeking")
    )
    (max_group_size,) = (
        summarize(vectors, ["length"], n="count(*)").selectExpr("max(n)").first()
    )
    n_buckets = math.ceil((max_group_size or 1) / bucket_size)
    return exact_matches.unionByName(
        _find_near_duplicates(deduplicated, tolerance, n_buckets)
    )
