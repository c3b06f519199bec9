"""Near-duplicate clustering with SimHash fingerprints (Charikar 2002) and vantage-point trees.

Fingerprints are deduplicated, then partitioned into shards by a small vantage-point tree. Each is
indexed in its home shard (as a resident) and probes shards within its search radius (as a visitor).
Each shard builds a local tree to find the exact pairs and emits only a spanning forest, so a dense
cluster yields fewer edges than it has members. Connected components assign the final clusters.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cursorsift.llm.batches import iter_groups, broadcast_by_value
from cursorsift.llm.vantage_tree import VantageTree
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.components import connected_components
from cursorsift.operators.skew import salted_join
from cursorsift.sources.storage import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_LEAF_SIZE = 128
_PROBES_PER_BATCH = 2**17
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 2**22


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute the 64-bit SimHash of UTF-8 text by majority vote over XXH64 word shingle hashes.

    Tokenization and lowercasing are ASCII-only, splitting on whitespace. Text with fewer than
    ``shingle_size`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    num_shingles = 0
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def fingerprint_documents(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) for each row, with the SimHash stored as a signed long."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                fingerprint(text.as_py() or b"", shingle_size) for text in batch["text"]
            )
            signed_hashes = np.fromiter(hashes, np.uint64).view(np.int64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": signed_hashes}
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def _bits(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the (left, right) pairs and return the smallest member of each node's set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


class _Shard:
    """Search index and union-find state for one shard's resident fingerprints."""

    def __init__(self, residents: pa.RecordBatch, radius: int):
        self._nodes = residents["node"].to_numpy()
        self._points = _bits(residents)
        self._radius = radius
        self._tree = VantageTree(self._points, _LEAF_SIZE)
        self._roots = np.arange(len(residents))
        self._connect(self._points)

    def _connect(self, queries: np.ndarray) -> np.ndarray:
        """Union residents that match the same query. Return one match index per query, or -1."""
        representatives = np.full(len(queries), -1)
        edges, num_buffered = [np.empty((2, 0), int)], 0
        for cell, query_indices in self._tree.reach(queries, self._radius):
            members = self._tree.cells[cell]
            in_radius = (
                np.bitwise_count(queries[query_indices, None] ^ self._points[members])
                <= self._radius
            )
            rows, columns = np.divmod(np.flatnonzero(in_radius), len(members))
            matched_queries = query_indices[rows]
            matches = members[columns]
            unassigned = representatives[matched_queries] < 0
            representatives[matched_queries[unassigned]] = matches[unassigned]
            edges.append(np.stack([representatives[matched_queries], matches]))
            num_buffered += len(matches)
            if num_buffered > len(self._roots):
                self._roots = _union_sets(self._roots, *np.hstack(edges))
                edges, num_buffered = edges[:1], 0
        self._roots = _union_sets(self._roots, *np.hstack(edges))
        return representatives

    def visitor_links(self, visitors: pa.RecordBatch) -> pa.RecordBatch:
        """Probe the index and return one edge for each visitor that matches a resident."""
        representatives = self._connect(_bits(visitors))
        has_match = representatives >= 0
        neighbors = self._nodes[representatives[has_match]]
        return pa.record_batch(
            {"node": visitors["node"].filter(has_match), "other": neighbors}
        )

    def resident_links(self) -> pa.RecordBatch:
        """Return a spanning forest of the residents, including connections via visitors so far."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        root_nodes = self._nodes[self._roots[non_roots]]
        return pa.record_batch({"node": self._nodes[non_roots], "other": root_nodes})


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_tree(fingerprints: DataFrame, max_shard_size: int) -> VantageTree:
    """Build the top-level tree from a bounded sample. It affects partitioning, not the result."""
    num_rows = fingerprints.count()
    rows_per_core = (
        num_rows // fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    shard_size = min(max_shard_size, max(rows_per_core, 4096))
    stride = max(shard_size // _SAMPLE_PER_SHARD, num_rows // _MAX_SAMPLE + 1, 2)
    sample = fingerprints.where(f"pmod(xxhash64(fingerprint), {stride}) = 0").select(
        "fingerprint"
    )
    return VantageTree(np.sort(_bits(sample.toArrow())), max(shard_size // stride, 1))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Return (node, other) edges spanning the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must be a materialized (fingerprint, node) table, deduplicated by fingerprint.
    """
    tree_bc = broadcast_by_value(
        fingerprints.sparkSession, _build_shard_tree(fingerprints, max_shard_size)
    )

    # Residents use slot 2 * shard and visitors 2 * shard + 1, so a shard's residents sort first.
    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, _PROBES_PER_BATCH):
            points = _bits(batch)
            home_shards = np.empty(len(batch), np.int64)
            for shard, residents in tree_bc.value.reach(points, 0):
                home_shards[residents] = shard
            for shard, candidates in tree_bc.value.reach(points, max_distance):
                # Distance is symmetric, so only one side of a cross-shard pair is replicated.
                indices = candidates[home_shards[candidates] <= shard]
                slots = 2 * shard + (home_shards[indices] != shard)
                yield batch.take(indices).append_column(
                    "slot", pa.array(slots, pa.int64())
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for slot, group in iter_groups(batches, "slot"):
            if slot % 2:
                yield from map(
                    shard.visitor_links, _coalesce_batches(group, _PROBES_PER_BATCH)
                )
                continue
            if shard:
                yield shard.resident_links()
            # Every shard has residents: at least the sampled fingerprints that defined its cell.
            shard = _Shard(pa.concat_batches(list(group)), max_distance)
        if shard:
            yield shard.resident_links()

    routed = fingerprints.select("fingerprint", "node").mapInArrow(
        lambda batches: _coalesce_batches(route_to_shards(batches), 10_000),
        "fingerprint long, node long, slot long",
    )
    partitioned = routed.repartition(routed.slot.bitwiseOR(1)).sortWithinPartitions(
        "slot", "node"
    )
    return partitioned.mapInArrow(search_shards, "node long, other long")


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_shard_size: int = 2**21,
) -> DataFrame:
    """Cluster near-duplicate documents, returning (doc_id, fingerprint, component_id) per row.

    Documents match if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is labeled with its minimum id. The search is exact. ``max_shard_size`` is
    the approximate number of fingerprints a task holds and does not affect the result.

    Text is never truncated. Null text or text with no words has fingerprint 0 and is matched
    normally. Rows with the same id count as one document and share a cluster. Rows with a null id
    are never matched and get a null ``component_id``. Empty input returns no rows, and other
    columns are ignored.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_size))
    with_ids = fingerprints.where("doc_id IS NOT NULL")
    # Neither table has more rows than the fingerprint table, so neither needs more files.
    num_files = max(fingerprints.rdd.getNumPartitions(), 1)
    distinct = materialize(
        summarize(with_ids, ["fingerprint"], node="min(doc_id)").coalesce(num_files)
    )
    joined = salted_join(fingerprints, distinct, ["fingerprint"], "doc_id", "left")
    doc_nodes = materialize(joined.coalesce(num_files))

    duplicate_edges = doc_nodes.where("doc_id != node").selectExpr(
        "doc_id AS node", "node AS other"
    )
    edges = find_spanning_edges(distinct, max_distance, max_shard_size).union(
        duplicate_edges
    )
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return doc_nodes.join(components, "doc_id", "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(component, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the minimum id in each cluster from ``cluster_near_duplicates``.

    Ties on id are broken by text in descending order. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_size, max_distance)
    duplicate_ids = clusters.where("doc_id != component_id").select("doc_id")
    rows = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    canonical = rows.where("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    ranked = derive(
        canonical,
        place="row_number() OVER (PARTITION BY doc_id ORDER BY row.text DESC)",
    )
    return ranked.where("place = 1").select("row.*").union(docs.where("doc_id IS NULL"))
