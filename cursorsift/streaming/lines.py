"""Streaming ingestion of record files."""

from pyspark.sql import DataFrame, SparkSession

from cursorsift.operators.columns import derive
from cursorsift.operators.records import (
    DECODED_FIELDS,
    invalid_lines,
    valid_lines,
    validate_records,
)
from cursorsift.schema import TABLE_SCHEMAS
from cursorsift.sources.storage import Folder, move_aside_existing
from cursorsift.sources.tables import empty_table
from cursorsift.streaming.live_table import LiveTable, StreamDeduplicator

_QUARANTINE_SCHEMA = "dataset string, delivery int, line string, error string"
_LINE_KEY_SCHEMA = "traj_id bigint, dataset string, digest binary"


class IngestedLines(LiveTable):
    """Appends valid lines, deduplicated per dataset, and quarantines all invalid lines.

    The state holds an id and a 32-byte digest per line. Both output tables are partitioned by
    batch, so a replayed batch overwrites its own partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = StreamDeduplicator(spark, f"{folder}/seen", _LINE_KEY_SCHEMA)

    def changes(self, lines: DataFrame) -> DataFrame:
        return validate_records(lines)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_df = derive(
            valid_lines(batch).drop("delivery"), digest="unhex(sha2(line, 256))"
        )
        new_lines = self._seen.first_occurrences(valid_df, batch_id)
        attempts = new_lines.selectExpr("dataset", "traj_id", *DECODED_FIELDS)
        tables = {"attempts": attempts, "quarantine": invalid_lines(batch)}
        for name, df in tables.items():
            df.write.parquet(
                move_aside_existing(
                    self.spark, f"{self.folder}/{name}/batch={batch_id}"
                )
            )

    def read(self) -> DataFrame:
        return self._table("attempts", TABLE_SCHEMAS["attempts"])

    def quarantined(self) -> DataFrame:
        """Return the invalid lines with their ``error``."""
        return self._table("quarantine", _QUARANTINE_SCHEMA)

    def _table(self, name: str, schema: str) -> DataFrame:
        if not Folder(self.spark, self.folder).has(name):
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{name}")
            .drop("batch")
        )
