"""Pack documents into full training sequences with balanced compute cost.

Attention is limited to each piece, so a piece of n tokens costs ``n + n * n / attention_scale``.
Pieces are assigned, longest first, to the lowest-cost sequence with enough capacity. Documents are
hash-partitioned into pools of a few megabytes that are packed independently, so a task holds at
most one pool's token ids at a time.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cursorsift.llm.batches import (
    SANITIZED_TEXT,
    iter_groups,
    broadcast_by_value,
    slice_by_size,
)
from cursorsift.llm.tokenizing import Tokenizer

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, cost double, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_ARROW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "cost": pa.float64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` of one document in a pool."""

    document: int
    start: int
    length: int


def piece_cost(length: int, attention_scale: float) -> float:
    """Estimate a piece's compute cost, in units of one token's non-attention cost."""
    return length + length * length / attention_scale


def pack_balanced_sequences(
    lengths: list[int], capacity: int, attention_scale: float
) -> list[list[Piece]]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A document is split if it exceeds the capacity or does not fit in any sequence. In the latter
    case it fills the sequence with the most free space, and the remainder is assigned next.
    """
    pieces = [
        Piece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    sequences: list[list[Piece]] = [
        [] for _ in range(math.ceil(sum(lengths) / capacity))
    ]
    free_space = np.full(len(sequences), capacity)
    costs = np.zeros(len(sequences))
    for doc_index, start, remaining in sorted(pieces, key=lambda piece: -piece.length):
        while remaining:
            length = min(remaining, int(free_space.max()))
            sequence_index = np.where(free_space >= length, costs, np.inf).argmin()
            sequences[sequence_index].append(Piece(doc_index, start, length))
            free_space[sequence_index] -= length
            costs[sequence_index] += piece_cost(length, attention_scale)
            start, remaining = start + length, remaining - length
    return sequences


def _rebatch_pool(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool's rows as one batch, or as several if duplicate rows make it too large."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_size(
            combined["n_bytes"].to_numpy(), max_bytes
        )
        yield from (combined[row_slice] for row_slice in full_slices)
        pending = [combined[last_slice]]
    yield from pending


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = 4096,
    pad_id: int = 0,
    attention_scale: float = 12 * 2048,
    pool_bytes: int = 2**22,
    pad_powers_of_two: bool = True,
) -> DataFrame:
    """Pack documents into one row per sequence: (sequence_id, n_tokens, cost, ids, pieces).

    Each document is tokenized and terminated with ``end_id``, and every token belongs to exactly
    one piece. ``ids`` holds ``capacity`` little-endian uint32 values, padded with ``pad_id`` after
    the first ``n_tokens``. Total padding per pool is less than one sequence. ``pieces`` lists, in
    order, (doc_id, start within the document, length, doc_tokens, offset within the sequence).
    Sequence ids are unique but not consecutive. ``attention_scale`` is the length at which
    attention costs as much as everything else, about twelve times a causal model's hidden size. If
    ``pad_powers_of_two`` is False, sequences whose ``n_tokens`` is a power of two are left
    unpadded, for trainers that batch those lengths separately.

    A null or empty text produces only ``end_id``, and a long text spans several sequences. All rows
    are packed, including duplicates and null ids. Length ties are broken by document id, and cost
    ties go to the earlier sequence. Empty input produces no rows, and other columns are ignored.
    """
    broadcast_tokenizer = broadcast_by_value(docs.sparkSession, tokenizer)

    def build_sequence(
        pieces: list[Piece], doc_ids: list[int], documents: list[np.ndarray]
    ) -> dict:
        ids = np.full(capacity, pad_id, "<u4")
        piece_rows = []
        offset = 0
        for doc_index, start, length in pieces:
            ids[offset : offset + length] = documents[doc_index][start : start + length]
            piece_rows.append(
                (doc_ids[doc_index], start, length, len(documents[doc_index]), offset)
            )
            offset += length
        if not pad_powers_of_two and offset.bit_count() == 1:
            ids = ids[:offset]
        cost = sum(piece_cost(piece.length, attention_scale) for piece in pieces)
        return {
            "n_tokens": offset,
            "cost": cost,
            "ids": ids.tobytes(),
            "pieces": piece_rows,
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_groups(batches, "pool"):
            next_id = pool_id << 32
            for batch in _rebatch_pool(pool_batches, 2 * pool_bytes):
                encoded = broadcast_tokenizer.value.encode(batch["text"], end_id)
                documents = np.split(
                    encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
                )
                doc_ids = batch["doc_id"].to_pylist()
                plan = pack_balanced_sequences(
                    [len(ids) for ids in documents], capacity, attention_scale
                )
                rows = [
                    {"sequence_id": sequence_id}
                    | build_sequence(pieces, doc_ids, documents)
                    for sequence_id, pieces in enumerate(plan, next_id)
                ]
                next_id += len(rows)
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_ARROW_SCHEMA)

    # Add a fixed per-row overhead so that empty texts also count toward the pool size.
    size_expr = "coalesce(octet_length(text), 0) + 64L AS n_bytes"
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", size_expr, f"{SANITIZED_TEXT} AS text"
    )
    n_pools = math.ceil((texts.selectExpr("sum(n_bytes)").first()[0] or 1) / pool_bytes)
    pooled = texts.selectExpr("*", f"pmod(xxhash64(doc_id, text), {n_pools}) AS pool")
    ordered = pooled.repartition("pool").sortWithinPartitions("pool", "doc_id", "text")
    return ordered.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
