"""Run duration and capacity usage queries."""

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import capacity, durations, sketches
from runledger.operators.metrics import ReportWindow
from runledger.queries.dataset import WINDOW, load_recent_runs, load_stored_runs


def duration_percentiles(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute exact duration percentiles per job in the report window."""
    return durations.duration_percentiles(load_recent_runs(spark, data_dir, window))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration quantiles across all jobs for each report date."""
    return sketches.approx_duration_quantiles(load_stored_runs(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs whose duration is an outlier for their job."""
    return durations.duration_outliers(load_stored_runs(spark, data_dir))


def slow_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that took more than twice their job's trailing average duration."""
    return durations.slow_run_alerts(load_stored_runs(spark, data_dir))


def duration_trends(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each job's linear duration trend in seconds per day."""
    return durations.duration_trends(load_stored_runs(spark, data_dir), window.as_of)


def duration_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run at which each job's typical duration shifted most."""
    return durations.duration_change_points(load_stored_runs(spark, data_dir))


def capacity_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and failed-run capacity usage by job and day, with subtotals."""
    return capacity.capacity_usage_rollup(load_stored_runs(spark, data_dir))


def costliest_jobs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Rank all jobs by capacity usage in the report window."""
    return capacity.costliest_jobs(load_recent_runs(spark, data_dir, window))


def hourly_capacity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly load on shared capacity."""
    return capacity.hourly_capacity_load(load_stored_runs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent runs and peak allocated capacity per day."""
    return capacity.peak_concurrency(load_stored_runs(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that started while another run of the same job was still active."""
    return capacity.overlapping_runs(load_stored_runs(spark, data_dir))
