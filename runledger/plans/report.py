"""Publish reports partitioned by date. Republishing a date overwrites only that partition."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runledger.functions.times import utc_date
from runledger.operators.digest import csv_name, firing_digests, build_report_digest
from runledger.operators.events import JOB_STATE_CHANGES, EventPattern
from runledger.operators.metrics import (
    REPORT_SCHEMA,
    ReportWindow,
    job_metrics,
    rolling_metrics,
)
from runledger.plans.ingest import IngestTarget, ingest_events
from runledger.plans.report_csv import write_report_csv
from runledger.sources.scratch import materialize
from runledger.sources.sinks import overwrite_partitions
from runledger.sources.tables import Table, read_or_empty
from runledger.vocabulary import TOP_JOBS, WINDOW_DAYS

METRICS = Table("metrics", f"report_date DATE, {REPORT_SCHEMA}, job_rank BIGINT")
# Stored separately because rolling windows end at the report time, while the daily window has no upper bound.
ROLLING_METRICS = Table("rolling_metrics", METRICS.schema)
DIGESTS = Table(
    "digests",
    """report_date DATE, job_rank BIGINT, job_name STRING, total_runs BIGINT, success_count BIGINT,
       failure_count BIGINT, last_run_state STRING, all_runs BIGINT, all_successes BIGINT, all_failures BIGINT,
       distinct_jobs BIGINT, success_rate DOUBLE, success_rate_text STRING, csv_name STRING, title STRING""",
)
FIRING_DIGESTS = Table(
    "firing_digests",
    """report_date DATE, fired_at TIMESTAMP, total_runs BIGINT, success_count BIGINT, failure_count BIGINT,
       success_rate DOUBLE, distinct_jobs BIGINT, top_job STRING""",
)


@dataclass(frozen=True)
class ReportFolder:
    """The report directory at ``path``, holding one date-partitioned table per output and the CSV files."""

    spark: SparkSession
    path: str

    def publish(self, table: Table, df: DataFrame) -> None:
        """Overwrite the ``report_date`` partitions of ``table`` that are present in ``df``."""
        overwrite_partitions(df, f"{self.path}/{table.name}", "report_date")

    def read(self, table: Table) -> DataFrame:
        """Read all published partitions of an output table."""
        return read_or_empty(
            self.spark, f"{self.path}/{table.name}", StructType.fromDDL(table.schema)
        )

    def csv_path(self, report_date: date) -> str:
        """Return the path of the CSV file for ``report_date``."""
        return f"{self.path}/csv/{csv_name(report_date)}"


def publish_daily_report(
    runs: DataFrame,
    window: ReportWindow,
    folder: ReportFolder,
    top_jobs: int = TOP_JOBS,
) -> bool:
    """Publish the job metrics, CSV file and digest. If the window is empty, publish nothing and return False.

    The runs are scanned once. The digest is written last, so its presence marks the date as complete.
    """
    metrics = job_metrics(runs, window)
    if not write_report_csv(metrics, folder.csv_path(window.report_date)):
        return False
    folder.publish(
        METRICS, metrics.withColumn("report_date", F.lit(window.report_date))
    )
    folder.publish(DIGESTS, build_report_digest(metrics, window.report_date, top_jobs))
    return True


def ingest_then_report(
    events: DataFrame,
    records: DataFrame,
    target: IngestTarget,
    window: ReportWindow,
    folder: ReportFolder,
    pattern: EventPattern = JOB_STATE_CHANGES,
) -> bool:
    """Ingest events into the run table, then publish the daily report from the updated table."""
    ingest_events(events, records, target, pattern)
    return publish_daily_report(target.table.read(), window, folder)


def publish_rolling_metrics(
    runs: DataFrame, folder: ReportFolder, days: int = WINDOW_DAYS
) -> None:
    """Backfill metrics for every report date, using the current state of each run."""
    folder.publish(ROLLING_METRICS, rolling_metrics(runs, days))


def publish_scheduled_reports(
    runs: DataFrame, firings: DataFrame, folder: ReportFolder, days: int = WINDOW_DAYS
) -> None:
    """Process pending schedule firings, publishing one digest per date.

    A firing is skipped if its date was already published by the same or a later firing, so a rerun
    after an interruption processes only the remaining ones.
    """
    published = folder.read(FIRING_DIGESTS).select(
        "report_date", F.col("fired_at").alias("published_at")
    )
    joined = firings.select("fired_at", utc_date("fired_at").alias("report_date")).join(
        published, "report_date", "left"
    )
    pending = joined.filter(
        F.col("published_at").isNull() | (F.col("fired_at") > F.col("published_at"))
    )
    # Materialize the pending firings first, because the write modifies the table they are derived from.
    folder.publish(FIRING_DIGESTS, firing_digests(runs, materialize(pending), days))
