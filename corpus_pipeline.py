"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is checkpointed as Parquet in shared storage, so losing an executor only recomputes part of
one stage. All stages except the last preserve their input columns, regardless of column names.
Every stage returns empty output for empty input and processes texts of any length in full.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cursorsift.llm import queries
from cursorsift.llm.decontamination import drop_contaminated
from cursorsift.llm.line_dedup import drop_repeated_lines
from cursorsift.llm.simhash import drop_near_duplicates
from cursorsift.sources.storage import scratch_folder
from cursorsift.sources.tables import write_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic rows using a model trained on the labelled documents in ``sf_dir``.

    Rows are classified on text alone, including duplicates and null ids. Null text counts as empty.
    """
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop rows this empties.

    ``n_chars`` is updated for shortened texts. Null and empty texts pass through unchanged, null
    ids sort first, and duplicate rows get the same result.
    """
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the lowest id.

    Null and empty texts form a single cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares a passage with the benchmark table in ``sf_dir``.

    Rows are checked on text alone, including duplicates and null ids. Null or empty text is kept.
    """
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence segment, with its position and token ids.

    All rows are packed, including duplicates and null ids. Null or empty text yields only EOS.
    """
    return queries.training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage writes its output and row count to ``work_folder``, which defaults to a new directory
    in shared storage. Pass the work folder of an interrupted run to resume after its last completed
    stage; the input tables must be unchanged.
    """
    work_folder = work_folder or scratch_folder(spark, "pipeline")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = write_once(spark, work_folder, stage_name, run_stage, source=sf_dir)
    return docs
