"""A Parquet table that supports atomic upserts by key.

Plain Spark has no ``MERGE`` for Parquet, so each change is written as a *layer*: its rows,
clustered by key, plus tombstones for the keys it deletes from older layers. A versioned commit
lists the layers, and readers use the latest commit, so they never see a partial write. Layers are
compacted once the newer ones together reach the size of an older one, so both the layer count and
write amplification grow logarithmically with table size. Concurrent writers are not supported.
"""

import operator
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64
from pyspark.sql.types import TimestampNTZType

from cursorsift.operators.skew import MAX_BROADCAST_ROWS
from cursorsift.sources.storage import Folder, cached
from cursorsift.sources.tables import empty_table

# Layers up to this size are cheaper to rewrite than to search, so every commit compacts them.
SMALL_LAYER_BYTES = 2**20

# Superseded layers are retained for this many more commits, as readers may still be using them.
GRACE_COMMITS = 10

_STRETCHES = 32


class _Layer(NamedTuple):
    name: str
    size: int
    drops_keys: bool


class _Commit(NamedTuple):
    version: int = 0
    layers: Sequence[_Layer] = ()
    note: Any = None

    @property
    def name(self) -> str:
        return f"commits/{self.version:012}.json"


def compute_covering_ranges(
    rows: DataFrame, column: str
) -> tuple[list[tuple[Column, Column]], int]:
    """Return a few (min, max) ranges covering a numeric or timestamp column, and the row count.

    Filtering on the ranges lets Parquet skip the files and pages outside them. With a single range,
    one outlier, such as a timestamp from a skewed clock, could force a full table scan.
    """
    dtype = rows.schema[column].dataType
    value = (
        f"double(timestamp({column}))"
        if dtype == TimestampNTZType()
        else f"double({column})"
    )
    low, high, n_rows = rows.selectExpr(
        f"min({value})", f"max({value})", "count(*)"
    ).first()
    if not n_rows:
        return [], 0
    bucket = expr(f"width_bucket({value}, {low!r}D, {high!r}D, {_STRETCHES})")
    bounds = rows.groupBy(bucket).agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    )
    return [
        (lit(lo).cast(dtype), lit(hi).cast(dtype)) for _, lo, hi in bounds.collect()
    ], n_rows


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning a false literal if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def _count_layers_to_keep(layers: Sequence[_Layer]) -> int:
    """Return how many of the oldest layers are large enough to skip compaction."""
    for index, layer in enumerate(layers):
        if layer.size <= max(
            SMALL_LAYER_BYTES, sum(newer.size for newer in layers[index + 1 :])
        ):
            return index
    return len(layers)


class KeyedTable:
    """An updatable table with the given ``schema``, stored under ``folder``.

    Keys must be non-null but need not be unique; rows that share a key are replaced together.
    The first key column must be numeric or a timestamp, and lookups are cheapest when the
    requested keys are clustered in that column.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._empty = empty_table(spark, schema)
        self._key = list(key)
        self._written_here: set[str] = set()
        self._retired: deque[set[str]] = deque()

    @property
    def note(self) -> Any:
        """The writer's latest progress metadata, committed atomically with the rows."""
        return self._latest().note

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._resolve(self._latest().layers)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``."""
        return self._search(keys, exact=True)

    def narrow_to(self, keys: DataFrame) -> DataFrame:
        """Return all rows matching ``keys``, possibly along with non-matching rows.

        This never shuffles an append-only table, so hot keys do not cause skew there.
        """
        return self._search(keys, exact=False)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without replacing existing rows."""
        self._commit(None, rows, None)

    def upsert(self, rows: DataFrame, note: Any = None) -> None:
        """Insert ``rows``, replacing existing rows with the same keys."""
        self._commit(rows, rows, note)

    def replace(self, keys: DataFrame, rows: DataFrame, note: Any = None) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``."""
        self._commit(keys, rows, note)

    def revise(
        self,
        keys: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        note: Any = None,
    ) -> None:
        """Replace the rows matching ``keys`` with the result of applying ``update_fn`` to them."""
        self._commit(keys, update_fn(self.lookup(keys)), note)

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest commit, for retention cleanup."""
        referenced = {layer.name for layer in self._latest().layers}
        existing = (f"data/{name}" for name in self._folder.names("data"))
        return [
            f"{self._folder.path}/{name}" for name in existing if name not in referenced
        ]

    def _latest(self) -> _Commit:
        commit_files = [
            name for name in self._folder.names("commits") if name.endswith(".json")
        ]
        if not commit_files:
            return _Commit()
        commit = _Commit(**self._folder.read_json(f"commits/{max(commit_files)}"))
        return commit._replace(layers=[_Layer(*layer) for layer in commit.layers])

    def _scan(self, layers: Sequence[_Layer], part: str) -> DataFrame:
        """Read the layers' ``rows`` or ``dropped`` keys, tagged with their ``_layer`` index."""
        empty_df = self._empty if part == "rows" else self._empty.select(self._key)
        scans = [empty_df.selectExpr("*", "0 AS _layer")]
        for index, layer in enumerate(layers):
            if part == "rows" or layer.drops_keys:
                path = f"{self._folder.path}/{layer.name}/{part}"
                layer_df = self._spark.read.schema(empty_df.schema).parquet(path)
                scans.append(layer_df.selectExpr("*", f"{index} AS _layer"))
        return reduce(DataFrame.union, scans)

    def _resolve(
        self,
        layers: Sequence[_Layer],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        rows = filter_fn(self._scan(layers, "rows")).alias("kept")
        tombstones = filter_fn(self._scan(layers, "dropped")).alias("dropped")
        keys_match = " AND ".join(f"kept.{name} = dropped.{name}" for name in self._key)
        is_deleted = expr(f"{keys_match} AND kept._layer < dropped._layer")
        return rows.join(tombstones, is_deleted, "left_anti").select(
            self._empty.columns
        )

    def _search(self, keys: DataFrame, exact: bool) -> DataFrame:
        layers, keys = self._latest().layers, keys.selectExpr(*self._key)
        range_filter, use_semi_join = lit(True), exact
        if sum(layer.size for layer in layers) > SMALL_LAYER_BYTES:
            key_ranges, n_keys = compute_covering_ranges(keys, self._key[0])
            range_filter = any_of(
                col(self._key[0]).between(*bounds) for bounds in key_ranges
            )
            if n_keys <= MAX_BROADCAST_ROWS:
                keys, use_semi_join = broadcast(keys), True

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            rows = rows.where(range_filter)
            return rows.join(keys, self._key, "left_semi") if use_semi_join else rows

        return self._resolve(layers, filter_by_keys)

    def _write(self, rows: DataFrame, name: str) -> int:
        # Salt with a row hash so that a hot key can span several files.
        clustered = rows.repartitionByRange(*self._key, xxhash64(*rows.columns))
        clustered.sortWithinPartitions(*self._key).write.parquet(
            f"{self._folder.path}/{name}"
        )
        return self._folder.size(name)

    def _commit(self, keys: DataFrame | None, rows: DataFrame, note: Any) -> None:
        base = self._latest()
        name = f"data/{uuid.uuid4().hex}"
        n_retained = _count_layers_to_keep(base.layers)
        retained = base.layers[:n_retained]
        to_merge = base.layers[n_retained:]
        old_df = self._resolve(to_merge)
        tombstones = self._scan(to_merge, "dropped").select(self._key)
        if keys is not None:
            keys = keys.selectExpr(*self._key)
            old_df = old_df.join(keys, self._key, "left_anti")
            tombstones = tombstones.union(keys)

        # Cache because range partitioning reads its input twice, first to sample the boundaries.
        with cached(rows.to(self._empty.schema)) as new_df:
            size = self._write(new_df.unionByName(old_df), f"{name}/rows")
        drops_keys = bool(retained) and (
            keys is not None or any(old.drops_keys for old in to_merge)
        )
        if drops_keys:
            size += self._write(tombstones.distinct(), f"{name}/dropped")

        layers = [*retained, _Layer(name, size, drops_keys)]
        commit = _Commit(base.version + 1, layers, base.note if note is None else note)
        self._folder.publish_json(commit.name, commit._asdict())
        self._written_here |= {name, commit.name}
        self._retire({base.name, *(layer.name for layer in to_merge)})

    def _retire(self, superseded: set[str]) -> None:
        """Delete superseded files written by this instance once their grace period expires."""
        self._retired.append(self._written_here & superseded)
        self._written_here -= superseded
        if len(self._retired) > GRACE_COMMITS:
            for name in self._retired.popleft():
                self._folder.remove(name)
