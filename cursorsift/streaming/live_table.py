"""Shared streaming support: checkpoints stored alongside tables, and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cursorsift.operators.columns import derive
from cursorsift.sources.keyed_table import KeyedTable
from cursorsift.sources.storage import cached


class StreamDeduplicator:
    """Deduplicates a stream across all batches by the columns of ``key_schema``.

    Spark's streaming deduplication has no partial aggregation, so all duplicates of a hot key would
    be shuffled to one task. Deduplicating within a micro-batch combines them before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, key_schema: str):
        self._key = StructType.fromDDL(key_schema).names
        self._table = KeyedTable(
            spark, folder, f"{key_schema}, batch_id bigint", self._key
        )

    def first_occurrences(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per key not seen in earlier batches. A replay returns the same keys."""
        batch_keys = batch.select(self._key).distinct()
        seen_keys = self._table.narrow_to(batch_keys).where(f"batch_id < {batch_id}")
        new_keys = batch_keys.join(seen_keys, self._key, "left_anti")
        self._table.append(derive(new_keys, batch_id=f"{batch_id}L"))
        return batch.dropDuplicates(self._key).join(seen_keys, self._key, "left_anti")


class LiveTable(ABC):
    """A table under ``folder`` that is updated incrementally from one or more streams.

    Restarting with the same sources and folder resumes from the last checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Must be idempotent, as the batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def follow(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.apply(batch, batch_id)

        writer = self.changes(*streams).writeStream.foreachBatch(process_batch)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )
