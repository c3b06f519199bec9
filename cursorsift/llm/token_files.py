"""Store token ids as Parquet list columns, optimized for selective reads.

A token directory contains two tables. ``tokens`` has one row per document, sorted by ``doc_id``,
with one file per shard. Row groups and pages are small and indexed, so a ``doc_id`` filter skips
files, row groups and pages, and ``ids`` is pruned unless selected. ``shards`` stores each shard's
global token offset, so texts only need to be encoded once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cursorsift.llm.batches import (
    SANITIZED_TEXT,
    split_batches,
    lengths_to_offsets,
    broadcast_by_value,
)
from cursorsift.llm.tokenizing import Tokenizer
from cursorsift.operators.columns import summarize
from cursorsift.operators.skew import lookup_join

_TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings. Dictionary encoding suits text; delta suits runs of ascending ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 2**25
    page_bytes: int = 2**18
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        """Return the Parquet writer options for this layout."""
        version = {"dictionary": "PARQUET_1_0", "delta": "PARQUET_2_0"}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": version,
            "parquet.enable.dictionary": str(self.encoding == "dictionary").lower(),
            "parquet.dictionary.page.size": str(2**22),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Rows are large, so check page sizes far more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": "4",
            "parquet.page.size.row.check.max": "64",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory at ``path``.

    Null or empty text produces only ``end_id``. All rows are written, including duplicates. Null
    ids sort first, and rows with the same id are ordered by text hash. Documents are never split,
    regardless of length. Empty input produces empty files, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_by_value(spark, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in split_batches(batches, _BATCH_BYTES):
            ids = tokenizer_bc.value.encode(batch["text"], end_id)
            lengths = ids.value_lengths().cast(pa.int64())
            offsets = next_offset + lengths_to_offsets(lengths.to_numpy())
            next_offset = offsets[-1]
            keys = {"doc_id": batch["doc_id"], "shard": batch["shard"]}
            yield pa.record_batch(
                keys | {"shard_offset": offsets[:-1], "n_tokens": lengths, "ids": ids}
            )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    sorted_texts = texts.repartitionByRange("doc_id", "text_hash").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    sharded = sorted_texts.selectExpr(
        "doc_id", "spark_partition_id() AS shard", f"{SANITIZED_TEXT} AS text"
    )
    writer = sharded.mapInArrow(encode_batches, _TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    )
    writer.parquet(f"{path}/tokens")

    # The unpartitioned window for the running total only processes one row per file.
    shard_sizes = summarize(
        _read_tokens(spark, path), ["shard"], shard_tokens="sum(n_tokens)"
    )
    shard_start_expr = (
        "sum(shard_tokens) OVER (ORDER BY shard) - shard_tokens AS shard_start"
    )
    shard_sizes.selectExpr("shard", shard_start_expr, "shard_tokens").write.parquet(
        f"{path}/shards"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = lookup_join(tokens, shards, ["shard"], "shard_offset")
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), where ``start`` is the document's global token offset.

    Supports column pruning and predicate pushdown on ``doc_id`` and ``n_tokens``.
    """
    return _with_global_offsets(_read_tokens(spark, path), _read_shards(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read (doc_id, start, ids) for the global token offset range ``[start, end)``.

    Documents that cross the range boundaries are trimmed, and shards outside it are skipped.
    """
    shards = _read_shards(spark, path)
    shards = shards.where(
        f"shard_start < {end} AND shard_start + shard_tokens > {start}"
    )
    min_shard, max_shard = shards.selectExpr("min(shard)", "max(shard)").first()
    tokens = _read_tokens(spark, path)
    docs = _with_global_offsets(
        tokens.where(tokens.shard.between(min_shard, max_shard)), shards
    )
    start_expr = f"greatest(start, {start})"
    end_expr = f"least(start + n_tokens, {end})"
    slice_expr = f"slice(ids, int({start_expr} - start + 1), int({end_expr} - {start_expr})) AS ids"
    return docs.where(f"{start_expr} < {end_expr}").selectExpr(
        "doc_id", f"{start_expr} AS start", slice_expr
    )
