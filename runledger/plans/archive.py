"""Keep the run table small by moving finished runs outside all report windows to a date-partitioned archive."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import timestamp_lit, utc_date
from runledger.sources import files
from runledger.sources.sinks import BatchId, rebalance_by, write_table
from runledger.sources.tables import create_empty_df, read_or_empty
from runledger.storage.run_table import RunTable
from runledger.vocabulary import TERMINAL_STATES


def archive_runs(table: RunTable, cutoff: datetime, archive_path: str) -> None:
    """Move terminal-state runs older than ``cutoff`` from the table to an archive partitioned by UTC date.

    Age is based on ``started_on``, falling back to ``recorded_at``. Runs are staged in a hidden directory,
    deleted from the table, and only then published to the archive, so no run is ever visible in both.
    After an interruption, the next call publishes staged runs whose delete committed. Their ids are never reused.
    """
    _publish_committed_loads(table, archive_path)
    version, runs = table.version(), table.read()
    started_on = F.col("started_on")
    cutoff_ts = timestamp_lit(cutoff)
    is_expired = (started_on < cutoff_ts) | (
        started_on.isNull() & (F.col("recorded_at") < cutoff_ts)
    )
    runs_to_archive = runs.filter(
        is_expired & F.col("job_state").isin(*TERMINAL_STATES)
    )
    if runs_to_archive.isEmpty():
        return

    load_id = f"archive-{uuid4().hex}"
    staging_path = f"{archive_path}/_pending/{load_id}"
    dated_runs = runs_to_archive.withColumn(
        "archive_date", utc_date(F.coalesce(started_on, "recorded_at"))
    )
    write_table(
        rebalance_by(dated_runs, "archive_date"), staging_path, ["archive_date"]
    )
    staged_runs = read_or_empty(table.spark, staging_path, runs.schema)
    table.merge(
        create_empty_df(table.spark, runs.schema),
        BatchId(load_id, 0),
        removed=staged_runs,
        based_on=version,
    )
    _publish_committed_loads(table, archive_path)
    table.compact()


def read_archive(table: RunTable, archive_path: str) -> DataFrame:
    """Read the runs archived from ``table``, including their ``archive_date``."""
    schema = table.read().withColumn("archive_date", F.current_date()).schema
    return read_or_empty(table.spark, archive_path, schema)


def _publish_committed_loads(table: RunTable, archive_path: str) -> None:
    for load_id in files.list_names(table.spark, f"{archive_path}/_pending"):
        if table.has_merged(BatchId(load_id, 0)):
            files.move(
                table.spark,
                f"{archive_path}/_pending/{load_id}",
                f"{archive_path}/load={load_id}",
            )
