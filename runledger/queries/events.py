"""Queries for reading, filtering and routing events, and for measuring delivery quality."""

from pyspark.sql import DataFrame, SparkSession

from runledger.analytics import delivery, sketches
from runledger.operators.events import (
    JOB_STATE_CHANGES,
    RUN_KEYS,
    count_deliveries_per_rule,
    has_run_keys,
)
from runledger.operators.lookup import look_up_runs, get_requested_run_keys
from runledger.plans import extracts
from runledger.queries.dataset import events, new_output_path
from runledger.sources.tables import RUN_RECORDS, TRIGGER_RULES

_DELIVERY = ("event_id", "received_at", *RUN_KEYS)


def event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all event deliveries with the declared schema and flatten them."""
    return events(spark, data_dir)


def event_pattern_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter deliveries to job state changes by source and detail type."""
    return events(spark, data_dir).filter(JOB_STATE_CHANGES.matches())


def extract_run_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job name and run ID, if present, from each job state change."""
    return event_pattern_filter(spark, data_dir).select(*_DELIVERY)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each job state change as valid if it has both a job name and a run ID."""
    return extract_run_keys(spark, data_dir).withColumn("valid", has_run_keys())


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup result for each (job name, run ID) pair referenced by the events."""
    lookups_df = look_up_runs(
        get_requested_run_keys(events(spark, data_dir)),
        RUN_RECORDS.load(spark, data_dir),
    )
    return lookups_df.select(
        *RUN_KEYS, "outcome", "run.job_state", "run.started_on", "run.completed_on"
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit trail containing each delivery as JSON with its ingest outcome."""
    records_df = RUN_RECORDS.load(spark, data_dir)
    return extracts.write_audit_trail(
        events(spark, data_dir), records_df, new_output_path(spark, "audit")
    )


def redrive_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route deliveries with no run record available on arrival to the retry or dead-letter queue."""
    records_df = RUN_RECORDS.load(spark, data_dir)
    queued_df = extracts.write_redrive_queues(
        events(spark, data_dir), records_df, new_output_path(spark, "redrive")
    )
    return queued_df.select(*_DELIVERY, "available_at", "wait_seconds", "verdict")


def route_events_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matching deliveries to a directory per trigger rule and count them by rule and event."""
    rules_df = TRIGGER_RULES.load(spark, data_dir)
    return count_deliveries_per_rule(
        extracts.write_routed_events(
            events(spark, data_dir), rules_df, new_output_path(spark, "routed")
        )
    )


def event_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate, late and out-of-order events per account and day."""
    return delivery.event_delivery_quality(events(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's state transitions and the time spent in the preceding state."""
    return delivery.state_transitions(events(spark, data_dir))


def event_record_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event states with run record states as of delivery time."""
    return delivery.event_record_disagreement(
        events(spark, data_dir), RUN_RECORDS.load(spark, data_dir)
    )


def approx_rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct job and run counts per rolling report window from stored daily sketches."""
    summaries_df = extracts.write_event_summaries(
        events(spark, data_dir), new_output_path(spark, "summaries")
    )
    return sketches.rolling_distinct(summaries_df)
