"""Queries for the daily report's individual metrics, published outputs and history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.analytics import history, trends
from runledger.functions.numbers import format_percentage, percentage
from runledger.functions.times import format_time, next_report_date
from runledger.operators import digest, metrics
from runledger.operators.metrics import ReportWindow
from runledger.plans import report
from runledger.plans.report_csv import (
    read_csv_records,
    read_report_csv,
    write_report_csv,
)
from runledger.queries.dataset import (
    WINDOW,
    create_seeded_target,
    events,
    load_recent_runs,
    load_stored_runs,
    new_output_path,
)
from runledger.sources.scratch import materialize
from runledger.sources.tables import REPORT_FIRINGS, RUN_RECORDS


def job_metrics(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return each job's metrics and latest run state in the window, ranked by failure count."""
    return metrics.job_metrics(load_stored_runs(spark, data_dir), window).orderBy(
        "job_rank"
    )


def trailing_window(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the runs in the report window."""
    return load_recent_runs(spark, data_dir, window)


def report_columns(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the eight report columns for each job, in CSV column order."""
    return metrics.summarize_jobs(load_recent_runs(spark, data_dir, window))


def runs_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count runs per job in the window, regardless of state."""
    return report_columns(spark, data_dir, window).select("job_name", "total_runs")


def successes_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count successful runs per job in the window."""
    return report_columns(spark, data_dir, window).select("job_name", "success_count")


def failures_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count failed runs per job in the window."""
    return report_columns(spark, data_dir, window).select("job_name", "failure_count")


def mean_duration_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute each job's mean duration in the window, exact to two decimal places."""
    return report_columns(spark, data_dir, window).select(
        "job_name", "avg_execution_time_seconds"
    )


def latest_run_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the status of each job's latest run in the window."""
    return metrics.latest_run_per_job(load_recent_runs(spark, data_dir, window))


def attach_latest_run(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Enrich each run in the window with the status of its job's latest run."""
    return metrics.attach_latest_run(load_recent_runs(spark, data_dir, window))


def last_failure_per_job(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return each job's latest failure in the window, even if a later run supersedes it in the report."""
    return metrics.last_failure_per_job(load_recent_runs(spark, data_dir, window))


def rank_jobs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Rank jobs by failure count, breaking ties by run count and then name."""
    return metrics.rank_jobs(
        report_columns(spark, data_dir, window).select(
            "job_name", "failure_count", "total_runs"
        )
    )


def top_failed_jobs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return the top five jobs by failure count."""
    return metrics.top_failed_jobs(report_columns(spark, data_dir, window))


def recently_recorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently recorded runs."""
    return metrics.get_recently_recorded_runs(load_stored_runs(spark, data_dir))


def overall_totals(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count runs, successes and failures across all jobs."""
    summary = digest.overall_summary(report_columns(spark, data_dir, window))
    return summary.select("all_runs", "all_successes", "all_failures")


def overall_success_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute the percentage of runs in the window that succeeded."""
    return digest.overall_summary(report_columns(spark, data_dir, window)).select(
        "success_rate"
    )


def distinct_jobs(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Count distinct jobs with a run in the window."""
    return digest.overall_summary(report_columns(spark, data_dir, window)).select(
        "distinct_jobs"
    )


def report_digest(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Build the report digest without publishing it."""
    return digest.build_report_digest(
        materialize(report_columns(spark, data_dir, window)), window.report_date
    )


def format_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored run's start time using the CSV timestamp format."""
    return load_stored_runs(spark, data_dir).select(
        "job_run_id", format_time("started_on").alias("started_on_text")
    )


def format_success_rate(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Format each job's success rate using the digest's percentage format."""
    formatted_rate = format_percentage(
        percentage(F.col("success_count"), F.col("total_runs"))
    )
    return report_columns(spark, data_dir, window).select(
        "job_name", formatted_rate.alias("success_rate_text")
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and title of each report that is the first to include a stored run."""
    dates = load_stored_runs(spark, data_dir).select(
        next_report_date("started_on").alias("report_date")
    )
    return (
        dates.dropna()
        .distinct()
        .select("report_date", *digest.report_labels(F.col("report_date")))
    )


def daily_report(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Publish the daily report and return its digest."""
    return _publish_report(spark, data_dir, window).read(report.DIGESTS)


def publish_daily_report(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Publish the daily report and return the published metrics for all jobs."""
    return _publish_report(spark, data_dir, window).read(report.METRICS)


def daily_report_csv(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Write the report CSV and return its records as raw text."""
    return read_csv_records(spark, _export_csv(spark, data_dir, window))


def metrics_csv_export(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Write the report CSV and return the metrics parsed back from it."""
    return read_report_csv(spark, _export_csv(spark, data_dir, window))


def ingest_then_report(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Ingest events into a copy of the run table, publish its report and return the metrics."""
    folder = _new_report_folder(spark)
    records = RUN_RECORDS.load(spark, data_dir)
    report.ingest_then_report(
        events(spark, data_dir),
        records,
        create_seeded_target(spark, data_dir),
        window,
        folder,
    )
    return folder.read(report.METRICS).drop("report_date")


def scheduled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every scheduled report trigger and return the latest digest for each date."""
    folder = _new_report_folder(spark)
    report.publish_scheduled_reports(
        load_stored_runs(spark, data_dir), REPORT_FIRINGS.load(spark, data_dir), folder
    )
    return folder.read(report.FIRING_DIGESTS)


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the metrics for all report dates in one job and return them."""
    folder = _new_report_folder(spark)
    report.publish_rolling_metrics(load_stored_runs(spark, data_dir), folder)
    return folder.read(report.ROLLING_METRICS)


def reports_as_known(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute point-in-time daily report counts for the past month, and count runs whose state has since changed."""
    return history.reports_as_known(
        RUN_RECORDS.load(spark, data_dir), *_past_month_range(window)
    )


def multi_window_metrics(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute report metrics over 1-, 7- and 30-day windows, per job and overall."""
    return trends.multi_window_metrics(load_stored_runs(spark, data_dir), window.as_of)


def week_over_week_changes(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compare each job's failure rate with the previous week, and flag jobs that ran in only one of the weeks."""
    return trends.week_over_week_changes(load_stored_runs(spark, data_dir), window)


def chronic_top_failures(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Return jobs ranked in the report's top five during the past month, with the number of days listed."""
    return trends.chronic_top_failures(
        load_stored_runs(spark, data_dir), *_past_month_range(window)
    )


def _past_month_range(window: ReportWindow) -> tuple[date, date]:
    return window.report_date - timedelta(days=30), window.report_date


def _new_report_folder(spark: SparkSession) -> report.ReportFolder:
    return report.ReportFolder(spark, new_output_path(spark, "reports"))


def _publish_report(
    spark: SparkSession, data_dir: str, window: ReportWindow
) -> report.ReportFolder:
    folder = _new_report_folder(spark)
    report.publish_daily_report(load_stored_runs(spark, data_dir), window, folder)
    return folder


def _export_csv(spark: SparkSession, data_dir: str, window: ReportWindow) -> str:
    path = _new_report_folder(spark).csv_path(window.report_date)
    write_report_csv(materialize(report_columns(spark, data_dir, window)), path)
    return path
