"""Look up the run records that events refer to.

An event supplies only the lookup keys. The stored state comes from the run's latest record,
so a late or duplicate event can never overwrite a newer state. Any ``records`` argument accepts
either typed run records or the job service's loosely typed JSON exports.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import JSON_TIMESTAMP_OPTIONS, seconds_between
from runledger.operators.constraints import is_accepted, with_violations
from runledger.operators.events import (
    JOB_STATE_CHANGES,
    RUN_KEYS,
    EventPattern,
    filter_accepted_events,
    has_run_keys,
)
from runledger.operators.exports import extract_export_keys, map_exports
from runledger.operators.joins import join_lookup, join_lookup_by_size, key_filter
from runledger.operators.latest import latest_per_key
from runledger.operators.mapping import RUN_FIELDS, RUN_ID, FieldMapping, map_records

_PAYLOAD_COLUMN = "_payload"


class Outcome(StrEnum):
    """The result of ingesting an event. The first applicable outcome takes precedence."""

    CORRUPT = "corrupt"
    FILTERED = "filtered"
    INVALID = "invalid"
    NOT_FOUND = "not_found"
    REFUSED = "refused"
    WRITTEN = "written"


def get_requested_run_keys(
    events: DataFrame, pattern: EventPattern = JOB_STATE_CHANGES
) -> DataFrame:
    """Return the distinct run keys of accepted events, so that each run is looked up only once."""
    return filter_accepted_events(events, pattern).select(*RUN_KEYS).distinct()


def prepare_lookup_records(
    records: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Select the run keys, ``record_id`` and the mapping's input columns, dropping records without a run ID."""
    if "export_id" in records.columns:
        keyed = extract_export_keys(records).withColumnRenamed(
            "payload", _PAYLOAD_COLUMN
        )
    else:
        keyed = records.select(
            *dict.fromkeys([RUN_ID, "job_name", "record_id", *mapping.record_columns])
        )
    return keyed.filter(F.col(RUN_ID).isNotNull())


def look_up_runs(
    run_keys: DataFrame, records: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Return the ``outcome``, ``violations`` and mapped fields (as ``run``) for each row of ``run_keys``."""
    candidates = key_filter(run_keys.select(RUN_ID))(
        prepare_lookup_records(records, mapping)
    )
    return resolve_lookups(
        run_keys, latest_per_key(candidates, [RUN_ID], ["record_id"]), mapping
    )


def resolve_lookups(
    run_keys: DataFrame, latest_records: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Like :func:`look_up_runs`, but takes only the latest :func:`prepare_lookup_records` row for each run."""
    joined = run_keys.join(_map_and_validate(latest_records, mapping), RUN_ID, "left")
    result_cols = [
        F.when(_is_found(), F.col(column)).alias(column)
        for column in ("violations", "run")
    ]
    return joined.select(*RUN_KEYS, _lookup_outcome().alias("outcome"), *result_cols)


def get_runs_to_write(lookups: DataFrame) -> DataFrame:
    """Return the mapped fields of runs that were found and passed validation, one row per run."""
    return lookups.filter(F.col("outcome") == Outcome.WRITTEN).select("run.*")


def get_rejected_events(
    events: DataFrame, lookups: DataFrame, pattern: EventPattern = JOB_STATE_CHANGES
) -> DataFrame:
    """Return the deliveries rejected during ingestion, each with its ``reason``.

    Well-formed events that do not match the pattern belong to other consumers and are excluded.
    """
    is_corrupt = (
        F.col("corrupt_line").isNotNull()
        if "corrupt_line" in events.columns
        else F.lit(False)
    )
    relevant_events = events.filter(is_corrupt | pattern.matches())
    failures = lookups.filter(F.col("outcome") != Outcome.WRITTEN).drop("run")
    joined = join_lookup_by_size(relevant_events, failures, RUN_KEYS, "left")
    reason = (
        F.when(is_corrupt, Outcome.CORRUPT)
        .when(~has_run_keys(), Outcome.INVALID)
        .otherwise(F.col("outcome"))
    )
    return joined.filter(reason.isNotNull()).select(
        *events.columns, reason.alias("reason"), "violations"
    )


def audit_events(
    events: DataFrame,
    records: DataFrame,
    pattern: EventPattern = JOB_STATE_CHANGES,
    mapping: FieldMapping = RUN_FIELDS,
) -> DataFrame:
    """Return one audit row per delivery, with its outcome, the state it wrote and the event as JSON."""
    latest = latest_per_key(
        prepare_lookup_records(records, mapping), [RUN_ID], ["record_id"]
    )
    run_lookup = _map_and_validate(latest, mapping).select(
        RUN_ID, "record_job_name", "violations", "run.job_state"
    )
    outcome = F.when(~pattern.matches(), Outcome.FILTERED).when(
        ~has_run_keys(), Outcome.INVALID
    )
    outcome = outcome.otherwise(_lookup_outcome())
    json_options = JSON_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
    return join_lookup(events, run_lookup, [RUN_ID], "left").select(
        "event_id",
        "received_at",
        *RUN_KEYS,
        outcome.alias("outcome"),
        F.when(outcome == Outcome.WRITTEN, F.col("job_state")).alias("written_state"),
        F.to_json(F.struct(*events.columns), json_options).alias("event_json"),
    )


def find_failed_lookups(
    events: DataFrame, records: DataFrame, pattern: EventPattern = JOB_STATE_CHANGES
) -> DataFrame:
    """Return deliveries that arrived before any record of their run, and whether each is retryable.

    All event columns are preserved, so retryable deliveries can be re-ingested directly.
    """
    deliveries = filter_accepted_events(events, pattern)
    first_records = records.groupBy(*RUN_KEYS).agg(
        F.min("observed_at").alias("available_at")
    )
    available_at = F.col("available_at")
    return (
        join_lookup(deliveries, first_records, RUN_KEYS, "left")
        .filter(available_at.isNull() | (available_at > F.col("received_at")))
        .select(
            *deliveries.columns,
            available_at,
            seconds_between("received_at", available_at).alias("wait_seconds"),
            F.when(available_at.isNull(), "dead").otherwise("retry").alias("verdict"),
        )
        .distinct()
    )


def _map_and_validate(latest_records: DataFrame, mapping: FieldMapping) -> DataFrame:
    job_name = F.col("job_name").alias("record_job_name")
    if _PAYLOAD_COLUMN in latest_records.columns:
        mapped = map_exports(
            latest_records.select(job_name, F.col(_PAYLOAD_COLUMN).alias("payload")),
            mapping,
        )
        validated = with_violations(mapped, mapping, unfit=F.col("unfit"))
    else:
        validated = with_violations(
            map_records(latest_records, mapping, job_name), mapping
        )
    return validated.select(
        RUN_ID, "record_job_name", "violations", F.struct(*mapping.columns).alias("run")
    )


def _is_found() -> Column:
    return F.col("record_job_name").eqNullSafe(F.col("job_name"))


def _lookup_outcome() -> Column:
    return (
        F.when(~_is_found(), Outcome.NOT_FOUND)
        .when(is_accepted(), Outcome.WRITTEN)
        .otherwise(Outcome.REFUSED)
    )
