"""Default report window, input table loaders and output helpers shared by the queries."""

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.mapping import RUN_FIELDS, FieldMapping
from runledger.operators.metrics import ReportWindow, filter_to_window
from runledger.plans.ingest import IngestTarget
from runledger.sources.events import read_events, stream_events
from runledger.sources.scratch import shared_folder
from runledger.sources.tables import JOB_RUNS, STATE_EVENTS
from runledger.storage.run_table import RunTable, read_runs

# Queries default to a fixed as-of timestamp so that their results are reproducible.
AS_OF = datetime(2024, 1, 31, 7, tzinfo=timezone.utc)
WINDOW = ReportWindow(AS_OF)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event deliveries."""
    return read_events(spark, STATE_EVENTS.path_in(data_dir))


def load_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event deliveries as a streaming DataFrame."""
    return stream_events(spark, STATE_EVENTS.path_in(data_dir))


def load_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs from a run table or a plain Parquet copy of one."""
    return read_runs(spark, JOB_RUNS.path_in(data_dir))


def load_recent_runs(
    spark: SparkSession, data_dir: str, window: ReportWindow
) -> DataFrame:
    """Load the stored runs within the report window."""
    return filter_to_window(load_stored_runs(spark, data_dir), window)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path on each call."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def create_empty_target(
    spark: SparkSession, mapping: FieldMapping = RUN_FIELDS
) -> IngestTarget:
    """Create an ingest target whose run table does not exist yet."""
    path = new_output_path(spark, "ingest")
    return IngestTarget(
        RunTable(spark, f"{path}/runs", mapping), f"{path}/quarantine", AS_OF
    )


def create_seeded_target(
    spark: SparkSession, data_dir: str, mapping: FieldMapping = RUN_FIELDS
) -> IngestTarget:
    """Create an ingest target whose run table is seeded with a copy of the stored runs."""
    target = create_empty_target(spark, mapping)
    target.table.create_from(load_stored_runs(spark, data_dir))
    return target
