"""Parquet writers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.session import preferring
from runledger.sources.tables import read_or_empty

_PARQUET_SETTINGS = {
    # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Shuffle files are not reused after a write, so clean them up without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class BatchId(NamedTuple):
    """Identifies a writer's batch so that replays can be detected. Batch numbers increase monotonically."""

    writer: str
    number: int

    @property
    def label(self) -> str:
        """The batch's partition value in a log table."""
        return f"{self.writer}-{self.number}"


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new table. Fails if ``path`` already exists."""
    with preferring(rows.sparkSession, _PARQUET_SETTINGS):
        rows.write.partitionBy(*partition_by).parquet(path)


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if it does not exist."""
    with preferring(rows.sparkSession, _PARQUET_SETTINGS):
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows`` partitioned by ``column``, overwriting only the partitions present in ``rows``."""
    with preferring(rows.sparkSession, _PARQUET_SETTINGS):
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(column).parquet(path)


def log_batch(rows: DataFrame, path: str, label: str) -> DataFrame:
    """Idempotently write a batch to partition ``batch=<label>`` of a log table and return the stored rows."""
    overwrite_partitions(rows.withColumn("batch", F.lit(label)), path, "batch")
    return read_or_empty(rows.sparkSession, f"{path}/batch={label}", rows.schema)


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` to keep each task from writing to every output partition.

    Unlike ``repartition``, this splits skewed partitions.
    """
    return rows.hint("rebalance", column)
