"""Streaming queries for the live views. Each runs until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.metrics import ReportWindow
from runledger.queries.dataset import WINDOW, load_event_stream, new_output_path
from runledger.sources.tables import RUN_RECORDS
from runledger.streaming.events import CleanEventLog, HourlyStateCounts
from runledger.streaming.failures import FailureBursts, FailureRateAlerts
from runledger.streaming.metrics import LiveJobMetrics
from runledger.streaming.runs import ActiveRuns, RunLifecycles


def stream_job_metrics(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute per-job metrics from a stream of run records, counting each run once."""
    record_stream = RUN_RECORDS.stream(spark, RUN_RECORDS.path_in(data_dir))
    return LiveJobMetrics(
        spark, new_output_path(spark, "live-metrics"), window.as_of, window.days
    ).catch_up(record_stream)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated log of valid events."""
    return CleanEventLog(spark, new_output_path(spark, "event-log")).catch_up(
        load_event_stream(spark, data_dir)
    )


def stream_hourly_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs entering each state per hour."""
    return HourlyStateCounts(spark, new_output_path(spark, "state-counts")).catch_up(
        load_event_stream(spark, data_dir)
    )


def stream_run_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's start and end, flagging runs with no terminal event before the timeout."""
    return RunLifecycles(spark, new_output_path(spark, "lifecycles")).catch_up(
        load_event_stream(spark, data_dir)
    )


def stream_failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect six-hour windows in which most of a job's runs failed."""
    return FailureRateAlerts(spark, new_output_path(spark, "alerts")).catch_up(
        load_event_stream(spark, data_dir)
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's closely spaced failures into bursts."""
    return FailureBursts(spark, new_output_path(spark, "bursts")).catch_up(
        load_event_stream(spark, data_dir)
    )


def stream_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that are still in progress."""
    return ActiveRuns(spark, new_output_path(spark, "active-runs")).catch_up(
        load_event_stream(spark, data_dir)
    )
