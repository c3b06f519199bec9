"""Test SimHash, vantage-point trees and near-duplicate clustering against brute force."""

import re

import numpy as np
import pytest
import xxhash

from cursorsift.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
    find_spanning_edges,
)
from cursorsift.llm.vantage_tree import VantageTree
from cursorsift.sources.tables import small_table
from tests.comparison import assert_same_rows, tuples
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    random_text,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(n_nodes: int, edges) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def close_pairs(points: np.ndarray, radius: int) -> list[list[int]]:
    return np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    ).tolist()


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate random fingerprints, chains of near-duplicates of a subset, and one dense cluster."""
    rng = np.random.default_rng(0)

    def flip_random_bits(
        values: np.ndarray, n_flips: int, bit_width: int = 64
    ) -> np.ndarray:
        masks = np.uint64(1) << rng.integers(
            0, bit_width, (n_flips, len(values)), np.uint64
        )
        return values ^ np.bitwise_xor.reduce(masks)

    batches = [rng.integers(0, 2**64, 1500, np.uint64)]
    for n_flips in (2, 1, 3, 2, 2):
        batches.append(flip_random_bits(batches[-1][:300], n_flips))
    batches.append(flip_random_bits(np.repeat(batches[0][-1], 1200), 4, bit_width=20))
    return rng.permutation(np.unique(np.concatenate(batches)))


def test_fingerprint_matches_reference_simhash():
    for text in ["A", "a B", "a b a b", *(text for _, text in EDGE_CASE_DOCUMENTS)]:
        assert fingerprint((text or "").encode(), 3) == reference_simhash(text)


def test_tree_prunes_most_comparisons_without_missing_matches(points):
    tree = VantageTree(points, leaf_size=16)
    compared = np.zeros((len(points), len(points)), bool)
    for cell, query_indices in tree.reach(points, 2):
        compared[np.ix_(query_indices, tree.cells[cell])] = True
    assert all(compared[a, b] for a, b in close_pairs(points, 2))
    assert compared.mean() < 0.2


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(2, 200), (3, 700), (2, 10**6), (0, 500)]
)
def test_spanning_edge_components_match_brute_force(
    spark, many_partitions, points, radius, shard_size
):
    rows = list(zip(points.view(np.int64).tolist(), range(len(points))))
    fingerprints_df = small_table(
        spark, rows, "fingerprint long, node long"
    ).repartition(3)
    edges = tuples(find_spanning_edges(fingerprints_df, radius, shard_size))
    expected = reference_components(len(points), close_pairs(points, radius))
    assert reference_components(len(points), edges) == expected


def test_clusters_near_duplicates_with_skewed_fingerprints(spark, many_partitions):
    texts = [
        f"{random_text(n % 10, 900)} {random_text(1000 + n, n // 10)}"
        for n in range(150)
    ]
    texts += [texts[33]] * 100
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    cluster_ids = reference_components(len(texts), close_pairs(fingerprints, 2))

    assert 10 <= len(set(cluster_ids)) < len(set(fingerprints))
    result = cluster_near_duplicates(
        make_documents(spark, enumerate(texts)), max_shard_size=20
    )
    assert_same_rows(
        tuples(result),
        zip(range(len(texts)), fingerprints.view(np.int64).tolist(), cluster_ids),
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))
    duplicate_to_cluster = {2: 1, 3: 1, 7: -9}
    assert_same_rows(
        tuples(cluster_near_duplicates(docs).drop("fingerprint")),
        [
            (doc_id, duplicate_to_cluster.get(doc_id, doc_id))
            for doc_id, _ in EDGE_CASE_DOCUMENTS
        ],
    )
    retained_rows = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] not in duplicate_to_cluster and "another" not in str(row[1])
    ]
    assert_same_rows(
        tuples(drop_near_duplicates(docs)),
        [(*row, *CLASHING_NAMES) for row in retained_rows],
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
