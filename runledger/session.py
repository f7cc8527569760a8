"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch or graph iteration compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MIN_ROWS_PER_TASK = 10_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Results do not depend on this tuning."""
    return (
        SparkSession.builder.appName("runledger")
        .config(map=_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` rows.

    AQE sizes partitions by compressed bytes, so it would assign millions of a skewed key's similar rows to one task.
    """
    return min(get_shuffle_partitions(spark), 2 + row_count // _MIN_ROWS_PER_TASK)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    The changes are visible to other threads, so only use this for settings that never affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
