"""Tiled NumPy search over the queries and items of arbitrarily large buckets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.ordering import with_range_id
from cursorsift.sources.storage import materialize

QUERIES_PER_TILE = 10_000


def to_vector_matrix(table: pa.Table, width: int = -1) -> np.ndarray:
    """Convert the equal-length arrays in the ``vector`` column to the rows of a NumPy matrix."""
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, width)
    )


def split_large_buckets(df: DataFrame) -> DataFrame:
    """Add a range partition id ``part`` over ``bucket`` and ``id``, splitting only large buckets."""
    return with_range_id(df, ["bucket", "id"], "part")


def search_tiles(
    queries: DataFrame,
    items: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search`` to every pair of query and item partitions within each bucket.

    Both inputs come from ``split_large_buckets``; ``search`` receives their ``id`` and ``vector``.
    Each part is the size of a shuffle partition, so queries are split further into slices of
    about ``QUERIES_PER_TILE`` rows.
    """
    query_parts = summarize(
        queries.withColumnRenamed("part", "query_part"),
        ["bucket", "query_part"],
        slices=f"ceil(count(*) / {QUERIES_PER_TILE})",
    )
    item_parts = items.selectExpr("bucket", "part AS item_part").distinct()
    tiles = materialize(query_parts.join(item_parts, "bucket"))

    def group_by_tile(df: DataFrame, part_col: str, slice_expr: str) -> GroupedData:
        joined = df.withColumnRenamed("part", part_col).join(
            tiles, ["bucket", part_col]
        )
        sliced = derive(joined, slice_no=slice_expr)
        # Both sides may share lineage; the aliases avoid ambiguous column references.
        tile_key = "struct(bucket, query_part, slice_no, item_part) AS tile"
        return sliced.selectExpr(tile_key, "id AS id", "vector AS vector").groupBy(
            "tile"
        )

    query_groups = group_by_tile(queries, "query_part", "pmod(xxhash64(id), slices)")
    cogrouped = query_groups.cogroup(
        group_by_tile(items, "item_part", "explode(sequence(0L, slices - 1))")
    )
    return cogrouped.applyInArrow(search, schema)
