"""Base class and shared helpers for streaming monitors."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runledger.operators.joins import join_null_safe
from runledger.sources.scratch import cached
from runledger.sources.sinks import BatchId
from runledger.storage.keyed_table import KeyedTable
from runledger.streaming.batches import start_foreach_batch


class Monitor(ABC):
    """A materialized view updated from a stream. Its result, state tables and checkpoint are stored under ``path``.

    Merges are idempotent: a table skips any batch it has already merged. A monitor that writes several tables
    is therefore safe to restart if it writes each table before the tables whose previous contents it depends on.
    """

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]
    cluster_by: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.result = self._table("result", self.keys, self.cluster_by)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, it stops after processing all available data."""
        self.result.create_if_absent(StructType.fromDDL(self.schema))
        return start_foreach_batch(
            self._changes(stream), f"{self.path}/checkpoint", self._handle, interval
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.result.read()

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the changes to apply in each micro-batch."""

    @abstractmethod
    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        """Apply one micro-batch's changes to the stored tables."""

    def _handle(self, batch_df: DataFrame, batch: BatchId) -> None:
        # count() executes the streaming plan exactly once, which commits its state even on replay.
        with cached(batch_df.hint("rebalance")) as changes:
            if changes.count():
                self._store(changes, batch)

    def _table(
        self, name: str, keys: Sequence[str], cluster_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", keys, cluster_by)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it, however late its duplicates arrive.

    ``dropDuplicates`` would send all copies of a row to one task. An aggregation combines them before
    the shuffle, and a row is new if it has appeared in only one micro-batch.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def add_stored_counts(counts: DataFrame, table: KeyedTable) -> DataFrame:
    """Add the counts stored in ``table`` to ``counts``, matching by key and column name."""
    table.create_if_absent(counts.schema)
    count_columns = [name for name in counts.columns if name not in table.keys]
    stored = table.read(around=counts).select(
        *table.keys, F.struct(*count_columns).alias("stored")
    )
    sums = [
        (F.col(name) + F.zeroifnull(f"stored.{name}")).alias(name)
        for name in count_columns
    ]
    return join_null_safe(counts, stored, table.keys, "left").select(*table.keys, *sums)
