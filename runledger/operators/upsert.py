"""Upsert by run id, expressed as a transformation of existing rows and updates."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import timestamp_lit
from runledger.operators.mapping import RUN_ID
from runledger.session import get_shuffle_partitions

_ID_BUCKETS_PER_PARTITION = 8


def stamp_recorded_at(
    updates: DataFrame, write_time: datetime | None = None
) -> DataFrame:
    """Set ``recorded_at`` to ``write_time``, which defaults to the current time."""
    return updates.withColumn(
        "recorded_at", timestamp_lit(write_time or datetime.now(timezone.utc))
    )


def assign_ids(new_runs: DataFrame, max_id: Column) -> DataFrame:
    """Return each run's key with a unique surrogate ``id`` above ``max_id``. ``new_runs`` must be deduplicated.

    Runs are hashed into n buckets, and bucket k assigns offsets k, k + n, k + 2n and so on. This avoids a
    global sort, leaves only small gaps, and is deterministic across task retries.
    """
    num_buckets = _ID_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        new_runs.sparkSession
    )
    bucket = F.pmod(F.xxhash64(RUN_ID), num_buckets)
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(RUN_ID)).cast("bigint")
        - 1
    )
    next_id = F.greatest(max_id, F.lit(0)).cast("bigint") + 1
    return new_runs.select(
        RUN_ID, (next_id + row_index * num_buckets + bucket).alias("id")
    )


def resolve_updates(
    existing: DataFrame,
    updates: DataFrame,
    max_id: Column,
    tracked_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the post-upsert rows for ``updates``, which must contain one row per run.

    Every column in ``updates`` overwrites the existing value, even with null. The id and any columns
    missing from ``updates`` are preserved. An extra ``previous`` struct holds the id and the
    pre-upsert values of ``tracked_columns``, and is null for new runs.
    """
    preserved_columns = [
        column for column in existing.columns if column not in updates.columns
    ]
    existing = existing.unionByName(updates.limit(0), allowMissingColumns=True)
    previous_rows = existing.select(
        RUN_ID, *preserved_columns, F.struct("id", *tracked_columns).alias("previous")
    )
    new_ids = assign_ids(updates.join(existing, RUN_ID, "left_anti"), max_id)
    resolved = updates.join(
        previous_rows.unionByName(new_ids, allowMissingColumns=True), RUN_ID
    )
    return resolved.select(*existing.columns, "previous")


def write_outcome(tracked_columns: Sequence[str]) -> Column:
    """Classify updates resolved with the same ``tracked_columns`` as 'inserted', 'changed' or 'unchanged'."""
    is_unchanged = F.struct("id", *tracked_columns) == F.col("previous")
    return (
        F.when(F.col("previous").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
