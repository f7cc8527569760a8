"""Jobs that write derived tables. Each requires an unused output path and returns the data it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runledger.analytics.history import run_state_history
from runledger.analytics.sketches import daily_event_summaries
from runledger.operators.constraints import (
    is_accepted,
    cast_to_stored_types,
    with_violations,
)
from runledger.operators.events import route_events
from runledger.operators.lookup import audit_events, find_failed_lookups
from runledger.operators.mapping import RUN_FIELDS, FieldMapping, map_records
from runledger.sources.sinks import write_table
from runledger.sources.tables import read_or_empty


def write_audit_trail(events: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Write every event delivery with its ingest outcome."""
    return _store(audit_events(events, records), path)


def write_redrive_queues(events: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Write deliveries whose lookup failed to the ``verdict=retry`` and ``verdict=dead`` partitions."""
    return _store(find_failed_lookups(events, records), path, ["verdict"])


def write_routed_events(events: DataFrame, rules: DataFrame, path: str) -> DataFrame:
    """Write the deliveries matching each trigger rule, partitioned by ``rule_id``."""
    return _store(route_events(events, rules), path, ["rule_id"])


def write_state_history(records: DataFrame, path: str) -> DataFrame:
    """Write the state history of every run."""
    return _store(run_state_history(records), path)


def write_event_summaries(events: DataFrame, path: str) -> DataFrame:
    """Write compact daily sketches for estimating distinct job and run counts over any window."""
    return _store(daily_event_summaries(events), path)


def write_validated_records(
    records: DataFrame, path: str, mapping: FieldMapping = RUN_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Write deduplicated records to ``accepted`` (cast to the table's types) and ``refused`` (raw values)."""
    validated = with_violations(map_records(records, mapping, "record_id"), mapping)
    accepted = cast_to_stored_types(validated.filter(is_accepted()), mapping).distinct()
    rejected = validated.filter(~is_accepted()).distinct()
    return _store(accepted, f"{path}/accepted"), _store(rejected, f"{path}/refused")


def _store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    write_table(df, path, partition_by)
    return read_or_empty(df.sparkSession, path, df.schema)
