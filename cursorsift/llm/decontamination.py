"""Detect benchmark contamination in training texts using spaced seeds (Ma, Tromp and Li 2002).

A seed hashes the words at a mask's 1 positions and skips those at its 0 positions, so it tolerates
substitutions that break every n-gram of the same length. Document seeds are joined with benchmark
seeds. Each hit gives a candidate alignment, which is verified by comparing the surrounding words.
A Bloom filter of the benchmark seeds discards nearly all clean text before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cursorsift.llm.batches import (
    SANITIZED_TEXT,
    split_batches,
    list_array,
    broadcast_by_value,
)
from cursorsift.llm.words import Characters, Words, mix64
from cursorsift.operators.columns import derive, summarize
from cursorsift.operators.skew import lookup_join, salted_join
from cursorsift.sources.storage import materialize
from cursorsift.sources.tables import stage_table

_SEEDS_SCHEMA = """
    row long, id long, words array<int>, seeds array<struct<seed long, position int>>
"""
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 2**29
# The Bloom filter is probed with three overlapping bit fields from a seed's upper bits.
_PROBE_SHIFTS = (35, 22, 9)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``min_matches`` matching words within ``window`` aligned words.

    With the defaults, at least one mask avoids all substitutions in any such overlap, so there are
    no false negatives. Items shorter than ``min_matches`` words must match in full. Items shorter
    than ``min_item_words`` are ignored because such short phrases are too common.
    """

    masks: tuple[str, ...] = ("1110111", "111010000011")
    window: int = 16
    min_matches: int = 13
    min_item_words: int = 8


def _spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each word position where the full mask fits."""
    count = max(len(hashes) - len(mask) + 1, 0)
    factors = mix64(np.arange(1, len(mask) + 1, dtype=np.uint64)) | np.uint64(1)
    match_offsets = (offset for offset, bit in enumerate(mask) if bit == "1")
    return sum(
        hashes[offset : offset + count] * factors[offset] for offset in match_offsets
    )


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    """Return the indices of seeds that may be in the Bloom filter, or all indices if it is None."""
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS if bloom is not None else ():
        bits = seeds[indices] >> shift & np.uint64(64 * len(bloom) - 1)
        indices = indices[(bloom[bits >> 6] >> (bits & 63) & 1).astype(bool)]
    return indices


def _extract_batch_seeds(
    batch: pa.RecordBatch, rule: OverlapRule, bloom: np.ndarray | None
) -> pa.RecordBatch:
    words = Words(Characters(batch["text"].to_pylist()))
    hashes = words.hashes()
    values, starts = [], []
    for mask in rule.masks:
        seeds = _spaced_seeds(hashes, mask)
        indices = _probe_bloom_filter(seeds, bloom)
        indices = indices[
            words.owners(indices) == words.owners(indices + len(mask) - 1)
        ]
        values.append(seeds[indices].view(np.int64))
        starts.append(indices)
    order = np.argsort(np.concatenate(starts))
    values = np.concatenate(values)[order]
    starts = np.concatenate(starts)[order]
    positions = (starts - words.offsets[words.owners(starts)]).astype(np.int32)
    offsets = np.searchsorted(starts, words.offsets)

    entries = pa.StructArray.from_arrays([values, positions], ["seed", "position"])
    list_columns = {
        "words": list_array((hashes >> 32).astype(np.int32), words.offsets),
        "seeds": list_array(entries, offsets),
    }
    seed_batch = pa.record_batch(
        {"row": batch["row"], "id": batch["id"]} | list_columns
    )
    return seed_batch.filter(np.diff(offsets) > 0)


def _extract_seeds(
    df: DataFrame, key: str, rule: OverlapRule, bloom: Broadcast | None
) -> DataFrame:
    """Return each text's word hashes and Bloom-filtered seeds, dropping texts with no seeds."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**18):
            yield _extract_batch_seeds(batch, rule, bloom.value if bloom else None)

    texts = df.selectExpr(
        "monotonically_increasing_id() AS row",
        f"bigint({key}) AS id",
        f"{SANITIZED_TEXT} AS text",
    )
    # Staging also keeps the row ids stable; a retried task could otherwise assign different ones.
    return stage_table(texts.mapInArrow(extract_partition, _SEEDS_SCHEMA), "seeds")


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter. Saturating it only lets more seeds into the join."""
    n_bits = min(
        1 << (_FILTER_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    bits = seeds.selectExpr(f"explode(array({probes})) AS bit")
    cells = summarize(
        derive(bits, cell="bit div 64"), ["cell"], bits="bit_or(1L << int(bit % 64))"
    )
    nonzero_cells = cells.toArrow()
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep alignments that contain an overlap, adding its item positions ``begin`` and ``end``."""
    first = f"greatest(first_hit - {rule.window}, 0)"
    last = f"least(last_hit + {rule.window}, size(item_words) - 1)"
    with_matches = derive(
        alignments,
        equal=f"filter(sequence({first}, {last}), at -> item_words[at] = get(words, at + shift))",
        needed=f"least(size(item_words), {rule.min_matches})",
    )
    begin = f"array_min(filter(equal, (at, i) -> get(equal, i + needed - 1) - at < {rule.window}))"
    end = f"array_max(filter(equal, (at, i) -> at - get(equal, i - needed + 1) < {rule.window}))"
    bounds = f"struct({begin} AS begin, {end} AS end)"
    # Use a generator so that the overlap predicate is not pushed down into the join.
    return with_matches.selectExpr(
        "*", f"inline(filter(array({bounds}), x -> x.begin IS NOT NULL))"
    )


def _find_overlaps_by_key(
    docs: DataFrame, key: str, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = _extract_seeds(
        benchmark.select("item_id", "text").distinct(), "item_id", rule, None
    )
    items = items.where(f"size(words) >= {rule.min_item_words}").toDF(
        "item", "item_id", "item_words", "seeds"
    )
    item_seeds = items.selectExpr("item", "inline(seeds) AS (seed, item_position)")
    candidates = _extract_seeds(
        docs,
        key,
        rule,
        broadcast_by_value(docs.sparkSession, _build_bloom_filter(item_seeds)),
    )

    hits = lookup_join(
        candidates.selectExpr("row", "inline(seeds)"), item_seeds, ["seed"], "row"
    )
    alignments = summarize(
        derive(hits, shift="position - item_position"),
        ["row", "item", "shift"],
        first_hit="min(item_position)",
        last_hit="max(item_position)",
    )
    with_items = salted_join(
        materialize(alignments), items.drop("seeds"), ["item"], "row"
    )
    return _verify_alignments(
        with_items.join(candidates.drop("seeds"), "row"), rule
    ).selectExpr(
        "id",
        "item_id",
        "begin + shift AS doc_word",
        "begin AS item_word",
        "end - begin + 1 AS n_words",
        "size(filter(equal, at -> at BETWEEN begin AND end)) AS n_matches",
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping alignment of a document and a benchmark item (item_id, text).

    The output columns are doc_id, item_id, doc_word and item_word (the overlap's zero-based start
    in each), n_words (its length through the last matching word) and n_matches. Words are runs of
    letters and digits. Matching ignores case, punctuation and whitespace, and covers the full text.

    Null and empty texts never match. Each document row is reported separately, including duplicate
    rows and null ids, while benchmark items are deduplicated. The result is empty if either input
    is empty. Other columns are ignored.
    """
    return _find_overlaps_by_key(docs, "doc_id", benchmark, rule).withColumnRenamed(
        "id", "doc_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose text is flagged by ``find_overlaps``, regardless of id. Keeps all columns."""
    overlaps = _find_overlaps_by_key(docs, "xxhash64(text)", benchmark, rule)
    contaminated_hashes = materialize(
        overlaps.selectExpr("id AS text_hash", "true AS tainted").distinct()
    )
    keyed_docs = docs.selectExpr("xxhash64(text) AS text_hash", "struct(*) AS row")
    flagged_docs = lookup_join(
        keyed_docs, contaminated_hashes, ["text_hash"], "row.doc_id", "left"
    )
    return flagged_docs.where("tainted IS NULL").select("row.*")
