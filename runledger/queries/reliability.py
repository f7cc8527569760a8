"""Queries for job health, failure patterns and run table data quality."""

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import failures, health, quality, sketches
from runledger.operators.metrics import ReportWindow
from runledger.plans.extracts import write_state_history
from runledger.queries.dataset import WINDOW, load_stored_runs, new_output_path
from runledger.sources.tables import RUN_RECORDS


def reconcile_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that are missing, orphaned or stale compared with the job service's records."""
    return quality.reconcile(
        load_stored_runs(spark, data_dir), RUN_RECORDS.load(spark, data_dir)
    )


def run_table_quality(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count stored runs with missing or inconsistent values per job."""
    return quality.run_table_quality(load_stored_runs(spark, data_dir), window.as_of)


def recording_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between run completion and ingestion into the run table, by day."""
    return quality.recording_lag(load_stored_runs(spark, data_dir))


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's state history with validity intervals (SCD Type 2)."""
    return write_state_history(
        RUN_RECORDS.load(spark, data_dir), new_output_path(spark, "history")
    )


def job_status_board(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the latest run state and last success time for every known job."""
    return health.job_status_board(load_stored_runs(spark, data_dir), window)


def stuck_runs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return runs still open past their timeout, including hung runs and stale rows missing a terminal event."""
    return health.stuck_runs(
        load_stored_runs(spark, data_dir),
        RUN_RECORDS.load(spark, data_dir),
        window.as_of,
    )


def overdue_jobs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return jobs that are overdue based on their median interval between runs."""
    return health.overdue_jobs(load_stored_runs(spark, data_dir), window.as_of)


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's consecutive failures into incidents and compute the time to recovery."""
    return failures.failure_incidents(load_stored_runs(spark, data_dir))


def flaky_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each job alternates between success and failure."""
    return failures.flaky_jobs(load_stored_runs(spark, data_dir))


def error_signatures(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Group failures by error message with numbers masked, and flag errors first seen in the report window."""
    return failures.error_signatures(load_stored_runs(spark, data_dir), window)


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which many jobs failed at the same time."""
    return failures.shared_outages(load_stored_runs(spark, data_dir))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error messages that account for a large share of all failures, with approximate counts."""
    return sketches.frequent_errors(load_stored_runs(spark, data_dir))
