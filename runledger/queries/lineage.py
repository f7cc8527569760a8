"""Lineage queries covering retries, run dependencies and job dependencies."""

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import lineage
from runledger.operators.metrics import ReportWindow
from runledger.queries.dataset import WINDOW
from runledger.sources.tables import RUN_RECORDS


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to its first attempt."""
    return lineage.retry_chains(RUN_RECORDS.load(spark, data_dir))


def retry_adjusted_metrics(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Compute per-job metrics, counting a run and all its retries as a single unit."""
    return lineage.retry_adjusted_metrics(RUN_RECORDS.load(spark, data_dir), window)


def workflow_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs connected by triggers or retries into workflow executions."""
    return lineage.workflow_executions(RUN_RECORDS.load(spark, data_dir))


def critical_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longest path through each run's upstream dependencies."""
    return lineage.critical_paths(RUN_RECORDS.load(spark, data_dir))


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each failed run upstream to the root cause of its failure cascade."""
    return lineage.failure_root_causes(RUN_RECORDS.load(spark, data_dir))


def job_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's direct and transitive dependents."""
    return lineage.job_blast_radius(RUN_RECORDS.load(spark, data_dir))
