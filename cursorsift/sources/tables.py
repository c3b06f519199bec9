"""Batch and streaming I/O for Parquet tables."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cursorsift.schema import TABLE_SCHEMAS, TRAINING_SET
from cursorsift.sources.storage import Folder, scratch_folder, move_aside_existing

# Splits a backlog of files into micro-batches to limit reprocessing after a failure.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # A streaming source accepts a single file only when the path is a glob pattern.
    pattern = f"{folder}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(pattern)


def repartition_if_few_splits(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` only if it has fewer partitions than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, key)


def balanced_task_count(df: DataFrame) -> int:
    """Return the partition count rounded up to a positive multiple of the core count.

    Use this as the task count for compute-heavy stages. By default, Spark coalesces a shuffle into
    slightly more tasks than there are cores, leaving most cores idle during the last wave.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(df.rdd.getNumPartitions() / n_cores), 1)


def read_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the attempts table, repartitioning if needed for compute-heavy per-path processing."""
    return repartition_if_few_splits(read_table(spark, folder, "attempts"), "traj_id")


def read_archived_lines(spark: SparkSession, folder: str, *datasets: str) -> DataFrame:
    """Read the raw lines (dataset, delivery, line) of the given datasets, or of all by default."""
    train_lines = read_table(spark, folder, "train_lines")
    train_lines = train_lines.selectExpr(
        f"'{TRAINING_SET}' AS dataset", "delivery", "line"
    )
    if datasets == (TRAINING_SET,):
        return train_lines
    lines = train_lines.unionByName(read_table(spark, folder, "test_lines"))
    return lines.where(lines.dataset.isin(*datasets)) if datasets else lines


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of known size via Arrow, so reading it needs no Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet, archiving any previous output, and read it back."""
    df.write.partitionBy(*partition_by).parquet(
        move_aside_existing(df.sparkSession, path)
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def write_once(
    spark: SparkSession,
    folder: str,
    name: str,
    build_fn: Callable[[], DataFrame],
    source: str,
) -> DataFrame:
    """Return the table ``<folder>/<name>``, building and writing it unless it is already complete.

    ``<name>.json`` is the completion marker and records the ``rows`` count and the ``source``.
    A table built from a different source raises ``ValueError``; partial output is archived.
    """
    output_dir = Folder(spark, folder)
    marker_file = f"{name}.json"
    if not output_dir.has(marker_file):
        written_df = write_table(build_fn(), f"{output_dir.path}/{name}")
        output_dir.publish_json(
            marker_file, {"source": source, "rows": written_df.count()}
        )
        return written_df
    if (stored_source := output_dir.read_json(marker_file)["source"]) != source:
        raise ValueError(
            f"{output_dir.path}/{name} was made from {stored_source}, not from {source}"
        )
    return spark.read.parquet(f"{output_dir.path}/{name}")


def stage_table(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of a large DataFrame by staging it as Parquet in the shared folder.

    Unlike a checkpoint, the staged table is compressed and supports column pruning.
    """
    return write_table(df, scratch_folder(df.sparkSession, prefix))
