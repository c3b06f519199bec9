"""Queries that run the corpus operators with production settings on a folder of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cursorsift.llm.decontamination import find_overlaps
from cursorsift.llm.language import fit_language_model
from cursorsift.llm.line_dedup import dedup_lines
from cursorsift.llm.packing import pack_documents
from cursorsift.llm.simhash import cluster_near_duplicates
from cursorsift.llm.token_counts import count_tokens
from cursorsift.llm.token_files import read_token_files, write_token_files
from cursorsift.llm.tokenizing import Tokenizer, tokenizer_path
from cursorsift.llm.top_k import quantize, top_inner_products
from cursorsift.llm.toxicity import ToxicityModel, fit_toxicity_model
from cursorsift.llm.warc import index_pages, read_archives, write_archives
from cursorsift.operators.columns import derive
from cursorsift.sources.storage import scratch_folder

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# Hold out a quarter of the documents for evaluation. No classifier is trained on their labels.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of ``<folder>/<table_name>.parquet``.

    Also sets a small Arrow batch size unless the session already configures one, because rows are
    large and both the JVM and Python buffer entire batches.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate three-line windows from each document and report the removed spans."""
    return dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[a:b]) for a, b in pairwise(batch["ids"].offsets.to_pylist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def token_file_index(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    path = path or scratch_folder(spark, "token-files")
    tokenizer = Tokenizer(tokenizer_path(TRAINING_VOCABULARY))
    write_token_files(
        read_corpus_table(spark, folder, "documents"), path, tokenizer, end_id=1
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(_with_checksums, schema)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = fit_language_model(docs.where(f"NOT {IS_HELD_OUT}")).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return all overlaps between documents and benchmark items. Clean documents are omitted."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_overlaps(docs, read_corpus_table(spark, folder, "benchmark"))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, folder, "labels").where(f"NOT {IS_HELD_OUT}")
    return fit_toxicity_model(read_corpus_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    scores = toxicity_model(spark, folder).score(
        read_corpus_table(spark, folder, "documents")
    )
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    tokenizer = Tokenizer(tokenizer_path(COUNTING_VOCABULARY))
    counts = count_tokens(read_corpus_table(spark, folder, "documents"), tokenizer)
    return derive(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster id."""
    docs = read_corpus_table(spark, folder, "documents")
    return cluster_near_duplicates(
        docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archived_pages(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record."""
    path = path or scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, folder, "pages"), path)
    return index_pages(read_archives(spark, path))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, quantizing to 1/64."""
    vectors = quantize(
        read_corpus_table(spark, folder, "embeddings"), 64, "vec_id", "embedding"
    )
    neighbours = top_inner_products(vectors.where("id % 20 = 0"), vectors, k=20)
    return neighbours.withColumnRenamed("item_id", "vec_id")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position, checksum and token ids."""
    tokenizer = Tokenizer(tokenizer_path(TRAINING_VOCABULARY))
    sequences = pack_documents(
        docs, tokenizer, end_id=2, capacity=CONTEXT_TOKENS, pad_powers_of_two=False
    )
    pieces = sequences.selectExpr(
        "sequence_id", "ids AS sequence_ids", "inline(pieces)"
    )
    return derive(
        pieces, ids="substring(sequence_ids, 4 * offset + 1, 4 * length)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_corpus_table(spark, folder, "documents")).drop("ids")
