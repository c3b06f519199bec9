"""Count tokens from pre-token frequencies, without materializing per-document token ids.

Subword pieces are counted once per distinct pre-token in the corpus and joined to each document's
pre-token frequencies. Word frequencies are heavily skewed, so the join is split in two: the most
common pre-tokens use a map-side broadcast join, and the rest use a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cursorsift.llm.batches import (
    SANITIZED_TEXT,
    split_batches,
    list_array,
    broadcast_by_value,
)
from cursorsift.llm.tokenizing import Tokenizer
from cursorsift.operators.columns import summarize
from cursorsift.operators.skew import salted_join
from cursorsift.sources.storage import materialize
from cursorsift.sources.tables import stage_table

_BATCH_BYTES = 2**22
_MAX_COMMON_BYTES = 64
_PARTIAL_COUNTS_SCHEMA = """
    row long, doc_id long, n_bytes long, common_tokens long,
    rare array<struct<pretoken string, frequency long>>
"""


def _with_piece_counts(pretokens: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = tokenizer_bc.value.count_pieces(batch["pretoken"])
            yield batch.append_column("pieces", pa.array(piece_counts))

    return pretokens.select("pretoken").mapInArrow(
        count_pieces, "pretoken string, pieces long"
    )


def _common_pretokens(
    texts: DataFrame, tokenizer_bc: Broadcast, limit: int
) -> DataFrame:
    """Return up to ``limit`` short pre-tokens that repeat most often within text batches."""

    def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2 * _BATCH_BYTES):
            pretokens, counts = (
                tokenizer_bc.value.split(batch["text"])[0].value_counts().flatten()
            )
            is_short = pc.binary_length(pretokens).to_numpy() <= _MAX_COMMON_BYTES
            batch_counts = pa.record_batch(
                {"pretoken": pretokens.cast(pa.string()), "n": counts}
            )
            yield batch_counts.filter(is_short & (counts.to_numpy() > 1))

    counts = texts.select("text").mapInArrow(count_repeated, "pretoken string, n long")
    tiered = materialize(summarize(counts, ["pretoken"], tier="int(8 * log2(sum(n)))"))
    # Frequency tiers are logarithmic, so this collects at most a few hundred rows.
    selected_tiers, remaining = [], limit
    for tier, size in sorted(tiered.groupBy("tier").count().collect(), reverse=True):
        remaining -= size
        if remaining >= 0:
            selected_tiers.append(tier)
    return tiered.where(tiered.tier.isin(selected_tiers))


def _count_batch_tokens(
    batch: pa.RecordBatch, tokenizer: Tokenizer, common_pieces: pa.Table
) -> pa.RecordBatch:
    """Return each text's token count for common pre-tokens and its rare pre-token frequencies."""
    pretokens, offsets = tokenizer.split(batch["text"])
    dict_encoded = pretokens.dictionary_encode()
    dictionary = dict_encoded.dictionary.cast(pa.string())
    row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    packed_keys, frequencies = np.unique(
        row_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
    )
    row_indices = packed_keys >> 32
    codes = packed_keys & 0xFFFFFFFF

    common_codes = (
        pc.index_in(common_pieces["pretoken"], dictionary).fill_null(-1).to_numpy()
    )
    in_batch = common_codes >= 0
    piece_counts = np.full(len(dictionary), -1)
    piece_counts[common_codes[in_batch]] = common_pieces["pieces"].to_numpy()[in_batch]
    piece_counts = piece_counts[codes]

    is_rare = piece_counts < 0
    token_counts = np.bincount(
        row_indices[~is_rare], (frequencies * piece_counts)[~is_rare], len(batch)
    )
    rare_entries = pa.StructArray.from_arrays(
        [dictionary.take(codes[is_rare]), frequencies[is_rare]],
        ["pretoken", "frequency"],
    )
    rare_lists = list_array(
        rare_entries, np.searchsorted(row_indices[is_rare], np.arange(len(batch) + 1))
    )
    partial_counts = batch.drop_columns("text").append_column(
        "common_tokens", pa.array(token_counts, pa.int64())
    )
    return partial_counts.append_column("rare", rare_lists)


def _join_piece_counts(frequencies: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Add ``pieces`` to the (row, pretoken, frequency) rows not covered by the broadcast join.

    The remaining short pre-tokens are rare. A long one, such as the address in a common footer,
    can be a hot key, so long pre-tokens use a salted join.
    """
    is_short = f"octet_length(pretoken) <= {_MAX_COMMON_BYTES}"
    short_rows = frequencies.where(is_short)
    long_rows = frequencies.where(f"NOT {is_short}")
    short_pieces, long_pieces = (
        _with_piece_counts(df.select("pretoken").distinct(), tokenizer_bc)
        for df in (short_rows, long_rows)
    )
    long_joined = salted_join(long_rows, long_pieces, ["pretoken"], "row")
    return short_rows.join(short_pieces, "pretoken").unionByName(long_joined)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row, equivalent to tokenizing the full text.

    ``max_broadcast_rows`` caps the broadcast lookup table and does not affect the result. Null or
    empty text has zero bytes and tokens. Duplicate rows and rows with null ids are preserved.
    Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_by_value(spark, tokenizer)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{SANITIZED_TEXT} AS text")
    common_pieces = _with_piece_counts(
        _common_pretokens(texts, tokenizer_bc, max_broadcast_rows), tokenizer_bc
    )
    common_pieces_bc = broadcast_by_value(
        spark, common_pieces.toArrow().combine_chunks()
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield _count_batch_tokens(batch, tokenizer_bc.value, common_pieces_bc.value)

    n_bytes_expr = "bigint(octet_length(text)) AS n_bytes"
    with_row_ids = texts.selectExpr(
        "monotonically_increasing_id() AS row", "doc_id", n_bytes_expr, "text"
    )
    # Staging also pins the nondeterministic row ids, which could otherwise change on a task retry.
    partial_counts = stage_table(
        with_row_ids.mapInArrow(compute_partial_counts, _PARTIAL_COUNTS_SCHEMA),
        "pretoken-tallies",
    )

    rare_pieces = _join_piece_counts(
        partial_counts.selectExpr("row", "inline(rare)"), tokenizer_bc
    )
    rare_counts = summarize(rare_pieces, ["row"], n="sum(frequency * pieces)")
    return partial_counts.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(n, 0) AS n_tokens"
    )
