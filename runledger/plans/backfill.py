"""Backfill the run table directly from run records or exports, without events."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from runledger.functions.times import timestamp_lit, utc_date
from runledger.operators.constraints import is_accepted, with_violations
from runledger.operators.exports import map_exports
from runledger.operators.joins import broadcast_if_small, fits_broadcast, join_null_safe
from runledger.operators.latest import get_current_records, latest_per_key
from runledger.operators.mapping import RUN_FIELDS, RUN_ID, FieldMapping, map_records
from runledger.operators.upsert import stamp_recorded_at
from runledger.plans.ingest import IngestTarget, InputKind
from runledger.sources.scratch import cached, materialize
from runledger.sources.sinks import BatchId, append_rows, log_batch
from runledger.sources.tables import read_or_empty
from runledger.storage.run_table import RunTable

_FEED_WRITER_ID = "record-feed"
_BATCH_ASSIGNMENT_SCHEMA = "record_id BIGINT, week_start DATE, number BIGINT"


def backfill_exports(exports: DataFrame, target: IngestTarget) -> None:
    """Map, coerce and validate JSON exports, then upsert the latest valid export for each run."""
    mapping = target.table.mapping
    validated = with_violations(
        map_exports(exports, mapping), mapping, unfit=F.col("unfit")
    ).drop("unfit")
    # Materialize so the expensive parsing runs once. Only rejected rows need their payload afterwards.
    validated = materialize(
        validated.withColumn("payload", F.when(~is_accepted(), F.col("payload")))
    )

    reason = (
        F.when(F.col("readable"), "refused").otherwise("unreadable").alias("reason")
    )
    rejected = validated.filter(~is_accepted()).select(
        *exports.columns, reason, "violations"
    )
    target.quarantine(InputKind.EXPORTS, rejected)

    accepted = validated.filter(is_accepted()).select("export_id", *mapping.columns)
    target.table.upsert(
        stamp_recorded_at(
            latest_per_key(accepted, [RUN_ID], ["export_id"]), target.write_time
        )
    )


def validate_current_records(
    records: DataFrame, mapping: FieldMapping = RUN_FIELDS
) -> DataFrame:
    """Map each run's current record and add ``violations``. Invalid records do not fall back to older ones."""
    current = get_current_records(records, "record_id", *mapping.record_columns)
    return with_violations(map_records(current, mapping, "record_id"), mapping)


def sync_records(records: DataFrame, target: IngestTarget) -> DataFrame:
    """Upsert each run's current record, e.g. after a mapping change, and return the upserted run keys."""
    validated = materialize(validate_current_records(records, target.table.mapping))
    target.quarantine(InputKind.RECORDS, _get_rejected_records(validated))
    accepted = validated.filter(is_accepted())
    target.table.upsert(stamp_recorded_at(accepted, target.write_time))
    return accepted.select(RUN_ID)


def apply_record_feed(
    records: DataFrame, target: IngestTarget, change_log_path: str
) -> None:
    """Upsert the records in one batch per UTC week of ``observed_at``, oldest first, and log every write.

    The last write wins, with ``recorded_at`` set to its ``observed_at``. Batch assignments are checkpointed
    alongside the change log before being applied, so a later call resumes pending batches with the same
    records and then processes all unassigned records, including late arrivals.
    """
    mapping = target.table.mapping
    validated = with_violations(
        map_records(records, mapping, "record_id", "observed_at"), mapping
    )
    last_applied = target.table.last_batch(_FEED_WRITER_ID) or 0
    assignments = _assign_batches(
        records, f"{change_log_path}/_progress/members", last_applied
    )
    pending_batches = (
        assignments.filter(F.col("number") > last_applied)
        .select("number", "week_start")
        .distinct()
    )
    for batch_number, week_start in sorted(pending_batches.collect()):
        batch = BatchId(_FEED_WRITER_ID, batch_number)
        start_ts = datetime.combine(week_start, time())
        week_records = validated.filter(
            F.col("observed_at").between(
                timestamp_lit(start_ts), timestamp_lit(start_ts + timedelta(days=7))
            )
        )
        ids = assignments.filter(F.col("number") == batch_number).select("record_id")
        is_large = not fits_broadcast(ids)
        batch_records = (
            _filter_by_ids(week_records, ids)
            if is_large
            else week_records.join(F.broadcast(ids), "record_id", "left_semi")
        )
        target.quarantine(
            InputKind.RECORDS, _get_rejected_records(batch_records).distinct(), batch
        )
        log_changes = partial(
            _log_changes, week_start=week_start, path=change_log_path, label=batch.label
        )
        with cached(
            _get_latest_accepted_records(batch_records), keep_partitions=is_large
        ) as updates:
            target.table.upsert_and_log(
                updates,
                ["job_state"],
                log_changes,
                batch,
                run_ids=materialize(updates.select(RUN_ID)),
            )


def read_change_log(table: RunTable, change_log_path: str) -> DataFrame:
    """Read the :func:`apply_record_feed` change log, with the week, stored row and previous state of each write."""
    table.ensure()
    table_schema = table.read().schema
    schema = StructType(
        [
            StructField("week_start", DateType()),
            *table_schema,
            StructField("previous_state", StringType()),
        ]
    )
    return read_or_empty(table.spark, change_log_path, schema)


def _filter_by_ids(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter records to a large set of ``ids``. If few records are excluded, only ids are shuffled."""
    excluded_ids = materialize(
        records.select("record_id").join(ids, "record_id", "left_anti")
    )
    return join_null_safe(
        records, broadcast_if_small(excluded_ids), ["record_id"], "left_anti"
    )


def _get_latest_accepted_records(validated: DataFrame) -> DataFrame:
    accepted = (
        validated.filter(is_accepted())
        .drop("violations")
        .withColumnRenamed("observed_at", "recorded_at")
    )
    return latest_per_key(accepted, [RUN_ID], ["record_id"])


def _log_changes(
    resolved: DataFrame, week_start: date, path: str, label: str
) -> DataFrame:
    log_columns = {
        "week_start": F.lit(week_start),
        "previous_state": F.col("previous.job_state"),
    }
    return log_batch(resolved.withColumns(log_columns).drop("previous"), path, label)


def _assign_batches(records: DataFrame, path: str, last_applied: int) -> DataFrame:
    """Assign unassigned records to new weekly batches, persist the assignments, and return all assignments."""
    spark = records.sparkSession
    schema = StructType.fromDDL(_BATCH_ASSIGNMENT_SCHEMA)
    assigned = read_or_empty(spark, path, schema)
    record_weeks = records.select(
        "record_id", F.trunc(utc_date("observed_at"), "week").alias("week_start")
    ).distinct()
    unassigned = materialize(record_weeks.join(assigned, "record_id", "left_anti"))
    last_batch_number = F.greatest(
        assigned.agg(F.max("number")).scalar(), F.lit(last_applied)
    )
    day_offset = F.date_diff("week_start", unassigned.agg(F.min("week_start")).scalar())
    append_rows(
        unassigned.withColumn(
            "number", last_batch_number + 1 + (day_offset / 7).cast("bigint")
        ),
        path,
        ["number"],
    )
    return read_or_empty(spark, path, schema)


def _get_rejected_records(validated: DataFrame) -> DataFrame:
    return validated.filter(~is_accepted()).withColumn("reason", F.lit("refused"))
