"""Queries that load and maintain the run table. Each returns the resulting table unless documented otherwise."""

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from runledger.operators import upsert
from runledger.operators.constraints import is_accepted
from runledger.operators.mapping import RUN_FIELDS, RUN_ID, TEXT, BIGINT, Field
from runledger.operators.metrics import ReportWindow
from runledger.plans import archive, backfill, ingest
from runledger.queries.dataset import (
    AS_OF,
    WINDOW,
    create_seeded_target,
    load_event_stream,
    events,
    create_empty_target,
    load_stored_runs,
    new_output_path,
)
from runledger.sources.scratch import materialize
from runledger.sources.tables import RUN_EXPORTS, RUN_RECORDS, Table
from runledger.storage.dated_run_table import DatePartitionedRunTable
from runledger.streaming.ingest import start_ingest


def run_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored runs with the declared schema."""
    return load_stored_runs(spark, data_dir)


def ensure_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the run table, load the stored runs, then call ``ensure`` again, which must be a no-op."""
    table = create_empty_target(spark).table
    table.ensure()
    table.merge(load_stored_runs(spark, data_dir))
    table.ensure()
    return table.read()


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the run table and ingest the full event backlog in a single batch."""
    target = create_empty_target(spark)
    ingest.ingest_events(
        events(spark, data_dir), RUN_RECORDS.load(spark, data_dir), target
    )
    return target.table.read()


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries quarantined by an initial load, with rejection reasons and constraint violations."""
    target = create_empty_target(spark)
    rejected_df = ingest.ingest_events(
        events(spark, data_dir), RUN_RECORDS.load(spark, data_dir), target
    )
    return rejected_df.select(
        "event_id", "received_at", "job_name", RUN_ID, "reason", "violations"
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a new run table."""
    return _stream_into(create_empty_target(spark), spark, data_dir)


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a copy of the stored runs."""
    return _stream_into(create_seeded_target(spark, data_dir), spark, data_dir)


def ingest_loose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a copy of the stored runs, using the JSON exports as the lookup source."""
    return _stream_into(
        create_seeded_target(spark, data_dir), spark, data_dir, RUN_EXPORTS
    )


def ingest_custom_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new run table from events and JSON exports, using a mapping with custom Python coercions."""

    def extract_run_mode(arguments: Any) -> str | None:
        mode = dict.get(arguments, "--mode")
        return mode if isinstance(mode, str) else None

    def parse_worker_size(worker_type: str) -> int | None:
        size_match = re.fullmatch(r"W\.([0-9]{1,4})X", worker_type)
        return size_match and int(size_match[1])

    mapping = RUN_FIELDS.only("job_name", RUN_ID, "job_state").adding(
        Field("QueueClass", "queue_class", str.upper),
        Field("Arguments", "run_mode", extract_run_mode, record_column="arguments"),
        Field(
            "WorkerType",
            "worker_size",
            parse_worker_size,
            IntegerType(),
            record_column="worker_type",
        ),
    )
    target = create_empty_target(spark, mapping)
    ingest.ingest_events(
        events(spark, data_dir), RUN_EXPORTS.load(spark, data_dir), target
    )
    return target.table.read()


def replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events, even old or duplicate ones, into a copy of the stored runs and return the rows written."""
    records_df = RUN_RECORDS.load(spark, data_dir)
    return ingest.replay_events(
        events(spark, data_dir), records_df, create_seeded_target(spark, data_dir)
    )


def backfill_run_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON exports into a copy of the stored runs."""
    target = create_seeded_target(spark, data_dir)
    backfill.backfill_exports(RUN_EXPORTS.load(spark, data_dir), target)
    return target.table.read()


def upsert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every run's current record into a copy of the stored runs."""
    return _sync_into(create_seeded_target(spark, data_dir), spark, data_dir)


def stamp_recorded_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's write timestamp after :func:`upsert_runs`, flagging the runs written by that upsert."""
    target = create_seeded_target(spark, data_dir)
    written_df = backfill.sync_records(
        RUN_RECORDS.load(spark, data_dir), target
    ).withColumn("written", F.lit(True))
    return (
        target.table.read()
        .select(RUN_ID, "recorded_at")
        .join(written_df, RUN_ID, "left")
        .fillna(False, ["written"])
    )


def assign_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each run that has a record, reusing the stored ``id`` if there is one."""
    stored_ids_df = load_stored_runs(spark, data_dir).select("id", RUN_ID)
    run_ids_df = RUN_RECORDS.load(spark, data_dir).select(RUN_ID).dropna().distinct()
    resolved_df = upsert.resolve_updates(
        stored_ids_df, run_ids_df, stored_ids_df.agg(F.max("id")).scalar()
    )
    return resolved_df.select("id", RUN_ID, F.col("previous").isNull().alias("is_new"))


def evolve_run_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a copy of the stored runs using a mapping with two fields added and one removed."""
    mapping = RUN_FIELDS.without("allocated_capacity").adding(
        Field("Attempt", "attempt", BIGINT, IntegerType()),
        Field("WorkerType", "worker_type", TEXT),
    )
    return _sync_into(create_seeded_target(spark, data_dir, mapping), spark, data_dir)


def upsert_run_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run records into a copy of the stored runs in weekly batches and return the change log."""
    target = create_seeded_target(spark, data_dir)
    change_log_path = new_output_path(spark, "change-log")
    backfill.apply_record_feed(
        RUN_RECORDS.load(spark, data_dir), target, change_log_path
    )
    return backfill.read_change_log(target.table, change_log_path)


def upsert_partitioned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the runs by start date, upsert the current records, and return each run with its final partition."""
    table = DatePartitionedRunTable(spark, new_output_path(spark, "dated-runs"))
    table.create_from(load_stored_runs(spark, data_dir))
    accepted_df = backfill.validate_current_records(
        RUN_RECORDS.load(spark, data_dir)
    ).filter(is_accepted())
    partition_changes_df = table.upsert(
        materialize(upsert.stamp_recorded_at(accepted_df, AS_OF))
    )
    runs_df = (
        table.read()
        .join(partition_changes_df, RUN_ID, "left")
        .fillna(False, ["moved", "inserted"])
    )
    return runs_df.select(
        "id",
        RUN_ID,
        "job_name",
        "job_state",
        "started_on",
        "start_date",
        "moved",
        "inserted",
    )


def archive_old_runs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Archive finished runs older than the window from a copy of the stored runs. Return retained and archived runs."""
    table = create_seeded_target(spark, data_dir).table
    archive_path = new_output_path(spark, "run-archive")
    archive.archive_runs(table, window.start, archive_path)
    archived_df = archive.read_archive(table, archive_path).withColumn(
        "archived", F.lit(True)
    )
    return (
        table.read()
        .withColumn("archived", F.lit(False))
        .unionByName(archived_df, allowMissingColumns=True)
    )


def _stream_into(
    target: ingest.IngestTarget,
    spark: SparkSession,
    data_dir: str,
    records: Table = RUN_RECORDS,
) -> DataFrame:
    record_stream = records.stream(spark, records.path_in(data_dir))
    checkpoint_path = new_output_path(spark, "checkpoint")
    start_ingest(
        load_event_stream(spark, data_dir), record_stream, target, checkpoint_path
    ).awaitTermination()
    return target.table.read()


def _sync_into(
    target: ingest.IngestTarget, spark: SparkSession, data_dir: str
) -> DataFrame:
    backfill.sync_records(RUN_RECORDS.load(spark, data_dir), target)
    return target.table.read()
