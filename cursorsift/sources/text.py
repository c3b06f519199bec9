"""Read and write text files of attempt records with LF or CRLF line endings.

A *delivery folder* is partitioned by dataset and delivery; higher delivery numbers are newer::

    <folder>/dataset=train/delivery=1/records.txt

Any other file or folder of records is a *plain input*: one dataset with a single delivery.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, when

from cursorsift.operators.records import (
    decode_records,
    fail_on_invalid,
    latest_records,
    validate_records,
)
from cursorsift.schema import TRAINING_SET
from cursorsift.sources.storage import Folder, move_aside_existing
from cursorsift.sources.tables import (
    MAX_BYTES_PER_TRIGGER,
    empty_table,
    balanced_task_count,
    read_archived_lines,
)

_DELIVERY_PARTITION_SCHEMA = "dataset string, delivery int"
_ARCHIVE_TABLE = "train_lines.parquet"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Partition paths encode empty and null values identically. Dataset names are never null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATASET_EXPR = "coalesce(dataset, '') AS dataset"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder into a ``line`` column, plus any partition columns.

    Lines are split on LF only. CRs are preserved, and validation accepts a trailing CR.
    """
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_deliveries(spark: SparkSession, folder: str, *datasets: str) -> DataFrame:
    """Read (dataset, delivery, line) rows for the given datasets, or for all by default."""
    lines = read_text_partitions(spark, folder, _DELIVERY_PARTITION_SCHEMA)
    lines = lines.selectExpr(_DATASET_EXPR, "delivery", "line")
    return lines.where(lines.dataset.isin(*datasets)) if datasets else lines


def read_plain(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a plain input as (dataset, delivery, line) rows."""
    partition_cols = lit(dataset).alias("dataset"), lit(1).alias("delivery")
    return read_lines(spark, path).select(*partition_cols, "line")


def is_plain(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is neither a delivery folder nor a folder with an archive table."""
    names = Folder(spark, path).names()
    return not any(
        name == _ARCHIVE_TABLE or name.startswith("dataset=") for name in names
    )


def read_input(
    spark: SparkSession, path: str, *datasets: str, plain_dataset: str = TRAINING_SET
) -> DataFrame:
    """Read (dataset, delivery, line) rows from any input, optionally filtered to ``datasets``.

    ``path`` can be a delivery folder, a folder with an archive table, or a plain input, which is
    assigned the dataset name ``plain_dataset``.
    """
    if is_plain(spark, path):
        if set(datasets) - {plain_dataset}:
            raise ValueError(
                f"{path} holds only one data set, so it cannot supply {datasets}"
            )
        return read_plain(spark, path, plain_dataset)
    is_archive = Folder(spark, path).has(_ARCHIVE_TABLE)
    return (read_archived_lines if is_archive else read_deliveries)(
        spark, path, *datasets
    )


def delivery_paths(spark: SparkSession, folder: str) -> dict[tuple[str, int], str]:
    """Map each (dataset, delivery) to its partition path, using directory listings only."""
    root = Folder(spark, folder)

    def list_partition_values(parent: str, prefix: str) -> list[str]:
        names = root.names(parent)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    return {
        (
            "" if dataset == _HIVE_DEFAULT_PARTITION else unquote(dataset),
            int(delivery),
        ): (f"{root.path}/dataset={dataset}/delivery={delivery}")
        for dataset in list_partition_values("", "dataset=")
        for delivery in list_partition_values(f"dataset={dataset}", "delivery=")
    }


def list_deliveries(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Return the sorted (dataset, delivery) pairs in a delivery folder."""
    return sorted(delivery_paths(spark, folder))


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream (dataset, delivery, line) rows from existing and new files in a delivery folder."""
    reader = spark.readStream.schema(f"line string, {_DELIVERY_PARTITION_SCHEMA}")
    lines = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).text(
        folder, lineSep="\n"
    )
    return lines.selectExpr(_DATASET_EXPR, "delivery", "line")


def write_deliveries(lines: DataFrame, folder: str) -> None:
    """Restore archived lines (dataset, delivery, line) to a new delivery folder."""
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    non_bom_lines = lines.fillna("", "line").where(~has_bom)
    non_bom_lines.write.partitionBy("dataset", "delivery").text(folder)

    # Readers strip a byte order mark (BOM) at the start of a file. Write the rare lines that start
    # with a BOM to a separate file per delivery, prefixed with an extra BOM.
    is_first = expr(
        "row_number() OVER (PARTITION BY dataset, delivery ORDER BY line) = 1"
    )
    bom_lines = lines.where(has_bom).withColumn("opens", is_first)
    bom_prefix = when(bom_lines.opens, _BYTE_ORDER_MARK).otherwise("")
    escaped_lines = bom_lines.sortWithinPartitions(
        "dataset", "delivery", ~bom_lines.opens
    ).select("dataset", "delivery", concat(bom_prefix, "line"))
    escaped_lines.write.mode("append").partitionBy("dataset", "delivery").text(folder)


def write_record_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write (dataset, line) rows as a single delivery per dataset and read them back."""
    output_df = lines.selectExpr("dataset", "1 AS delivery", "line")
    output_df.write.partitionBy("dataset", "delivery").text(
        move_aside_existing(lines.sparkSession, folder)
    )
    return read_deliveries(lines.sparkSession, folder)


def read_text_partitions(
    spark: SparkSession, folder: str, partition_schema: str
) -> DataFrame:
    """Read Hive-partitioned text as ``line`` plus partition columns; the folder may be empty."""
    schema = f"line string, {partition_schema}"
    root = Folder(spark, folder)
    if root.has("") and all(name.startswith(("_", ".")) for name in root.names()):
        return empty_table(spark, schema)
    return spark.read.schema(schema).text(folder, lineSep="\n")


def read_records(spark: SparkSession, path: str, *datasets: str) -> DataFrame:
    """Read the latest attempt per dataset and id from any input supported by ``read_input``."""
    lines = read_input(spark, path, *datasets)
    return latest_records(validate_records(lines), tasks=balanced_task_count(lines))


def scan_records(lines: DataFrame, labeled: bool, strict: bool = False) -> DataFrame:
    """Parse raw lines into typed attempts, preserving other columns and duplicate rows.

    Blank lines are skipped. Invalid lines fail the job if ``strict`` and are skipped otherwise.
    """
    validated = validate_records(lines, labeled)
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return decode_records(
        fail_on_invalid(validated) if strict else validated, passthrough_cols
    )


def scan_labeled(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Attempts from a file or folder of ``id points target label`` records."""
    return scan_records(read_lines(spark, path), labeled=True, strict=strict)


def scan_unlabeled(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read attempts with a null label from a file or folder of ``id points target`` records."""
    return scan_records(read_lines(spark, path), labeled=False, strict=strict)
