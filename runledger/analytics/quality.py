"""Data quality checks for the run table and the JSON exports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.json_values import is_present, json_type
from runledger.functions.runs import failed
from runledger.functions.text import concat_matching_names, is_non_empty
from runledger.functions.times import (
    timestamp_lit,
    next_report_date,
    seconds_between,
    utc_date,
)
from runledger.operators.constraints import overflows, stored_value
from runledger.operators.exports import parse_exported_run, unwrap_exports
from runledger.operators.latest import get_current_records
from runledger.operators.mapping import (
    DOUBLE,
    RUN_FIELDS,
    RUN_ID,
    BIGINT,
    FieldMapping,
    map_records,
)
from runledger.vocabulary import TERMINAL_STATES, ACTIVE_STATES


def run_table_quality(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Count, per job, the runs with each kind of missing or inconsistent value that would distort the report."""
    state = F.col("job_state")
    start = F.col("started_on")
    end = F.col("completed_on")
    duration = F.col("execution_time_seconds")
    violations = {
        "no_start": start.isNull(),
        "future_start": start > timestamp_lit(as_of),
        "ends_before_start": end < start,
        "negative_duration": duration < 0,
        "ended_incomplete": state.isin(*TERMINAL_STATES)
        & (end.isNull() | duration.isNull()),
        "unknown_state": ~state.isin(*TERMINAL_STATES, *ACTIVE_STATES),
        "failed_without_error": failed() & ~is_non_empty(F.col("error_message")),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in violations.items()
    ]
    return runs.groupBy("job_name").agg(F.count("*").alias("total_runs"), *counts)


def recording_lag(runs: DataFrame, late_threshold_seconds: int = 300) -> DataFrame:
    """Summarize the lag between each run's completion and its last write, per UTC completion date.

    ``missed_report`` counts the runs last written after the next report was due.
    """
    lag = seconds_between("completed_on", "recorded_at")
    return (
        runs.filter(F.col("completed_on").isNotNull())
        .groupBy(utc_date("completed_on").alias("completed_date"))
        .agg(
            F.count("*").alias("completed_runs"),
            F.count_if(lag > late_threshold_seconds).alias("late_runs"),
            F.count_if(
                next_report_date("recorded_at") > next_report_date("completed_on")
            ).alias("missed_report"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def reconcile(
    runs: DataFrame, records: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Return the runs that differ between the run table and the job service's current records.

    Each is labeled 'missing' (not in the table), 'orphan' (only in the table) or 'stale' (see ``differing_fields``).
    """
    current = map_records(
        get_current_records(records, *mapping.record_columns), mapping
    )
    compared_fields = [field for field in mapping.fields if field.column != RUN_ID]
    names = [field.column for field in compared_fields]
    overflow_flags = [
        overflows(field, current.schema[field.column].dataType).alias(field.column)
        for field in compared_fields
    ]
    typed_record = F.struct(*map(stored_value, compared_fields))
    current = current.select(
        RUN_ID, typed_record.alias("record"), F.struct(*overflow_flags).alias("unfit")
    )
    joined = runs.select(RUN_ID, F.struct(*names).alias("stored")).join(
        current, RUN_ID, "full"
    )

    stored = F.col("stored")
    record = F.col("record")
    overflowed = F.col("unfit")
    differing_fields = concat_matching_names(
        {
            name: overflowed[name] | ~record[name].eqNullSafe(stored[name])
            for name in names
        }
    )
    finding = (
        F.when(stored.isNull(), "missing")
        .when(record.isNull(), "orphan")
        .otherwise("stale")
    )
    return joined.filter((finding != "stale") | (differing_fields != "")).select(
        RUN_ID,
        finding.alias("finding"),
        F.when(finding == "stale", differing_fields).alias("differing_fields"),
        stored["job_state"].alias("stored_state"),
        record["job_state"].alias("current_state"),
    )


def coercion_losses(
    exports: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Count the values that were missing, converted or silently lost in coercion, per export date and numeric field."""
    parsed_count = F.count("run")
    field_counts = []
    for field in mapping.fields:
        if field.coercion in (DOUBLE, BIGINT):
            value = F.col("run")[field.source_key]
            present_count = F.count_if(is_present(value))
            converted_count = F.count_if(field.coercion.claims(value))
            field_counts.append(
                F.struct(
                    F.lit(field.source_key).alias("source_key"),
                    (parsed_count - present_count).alias("missing_count"),
                    converted_count.alias("converted_count"),
                    (present_count - converted_count).alias("lost_count"),
                )
            )
    by_date = unwrap_exports(exports, mapping).groupBy(
        utc_date("exported_at").alias("export_date")
    )
    return by_date.agg(
        F.when(parsed_count > 0, F.array(*field_counts)).alias("fields")
    ).select("export_date", F.inline("fields"))


def export_schema_drift(
    exports: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """List each combination of key and JSON type observed in the exports, and whether the key is mapped."""
    entries = F.transform(
        F.map_entries(parse_exported_run("MAP<STRING, STRING>")),
        lambda entry: F.struct(
            entry["key"].alias("source_key"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    return (
        exports.select("exported_at", F.inline(F.array_distinct(entries)))
        .groupBy("source_key", "json_type")
        .agg(
            F.count("*").alias("export_count"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
        .withColumn("mapped", F.col("source_key").isin(mapping.source_keys))
    )
