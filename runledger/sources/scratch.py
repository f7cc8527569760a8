"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from runledger.session import preferring
from runledger.sources import files
from runledger.sources.sinks import write_table

Arguments = ParamSpec("Arguments")

# Scratch directories created by the innermost active call to a @stores_result function.
_intermediate_dirs: ContextVar[list[str]] = ContextVar("interim_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runledger-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory that is deleted when the application exits."""
    temp_dir = files.create_temp_dir(spark, shared_folder(spark))
    _intermediate_dirs.get([]).append(temp_dir)
    return f"{temp_dir}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate the lineage.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    """
    path = scratch_path(rows.sparkSession)
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stores_result(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and then delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        token = _intermediate_dirs.set(temp_dirs := [])
        try:
            df = compute(*args, **kwargs)
        finally:
            _intermediate_dirs.reset(token)
        materialized_df = materialize(df)
        for temp_dir in temp_dirs:
            files.delete_temp_dir(df.sparkSession, temp_dir)
        return materialized_df

    return wrapper


@contextmanager
def cached(rows: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block and unpersist on exit, so long-running streams do not leak storage.

    ``keep_partitions`` preserves the output partitioning, so a join on the last shuffle key avoids a reshuffle.
    Use it only for large batches: a small batch would be written as one file per shuffle partition.
    """
    can_coalesce = str(not keep_partitions).lower()
    with preferring(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": can_coalesce},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
