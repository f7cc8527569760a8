"""Update the run table from a batch of state-change events."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.operators.events import JOB_STATE_CHANGES, EventPattern
from runledger.operators.lookup import (
    resolve_lookups,
    look_up_runs,
    get_rejected_events,
    get_requested_run_keys,
    get_runs_to_write,
)
from runledger.operators.mapping import FieldMapping
from runledger.operators.upsert import stamp_recorded_at, write_outcome
from runledger.sources import files
from runledger.sources.scratch import cached, materialize
from runledger.sources.sinks import BatchId, log_batch
from runledger.sources.tables import RUN_RECORDS, Table, create_empty_df
from runledger.storage.keyed_table import KeyedTable
from runledger.storage.run_table import RunTable

# A DataFrame of typed run records or JSON exports, or a keyed table holding the current one for each run.
Records = DataFrame | KeyedTable


class InputKind(StrEnum):
    """Input types that can be rejected. Each has its own schema, and therefore its own quarantine directory."""

    EVENTS = "events"
    EXPORTS = "exports"
    RECORDS = "records"


@dataclass(frozen=True)
class IngestTarget:
    """Destinations and write settings for an ingest.

    Attributes:
        table: The run table, created if it does not exist.
        quarantine_path: Location of rejected input, with a ``reason`` for each row. Invalid input never
            fails a job.
        write_time: The ``recorded_at`` value for written rows. Defaults to the time of each write.
        load_id: Identifier for a one-off load (letters, digits and ``-_.``), so that a rerun overwrites its
            rejected rows instead of duplicating them. Defaults to a new id for every load.
    """

    table: RunTable
    quarantine_path: str
    write_time: datetime | None = None
    load_id: str | None = None

    def quarantine(
        self, kind: InputKind, rejected: DataFrame, batch: BatchId | None = None
    ) -> DataFrame:
        """Quarantine the rejected rows of one load or ``batch``, and return them as written."""
        label = batch.label if batch else f"load-{self.load_id or uuid4().hex}"
        return log_batch(rejected, f"{self.quarantine_path}/{kind}", label)

    def read_quarantine(self, kind: InputKind) -> DataFrame:
        """Read all quarantined rows of one kind, with their ``reason``, ``violations`` and ``batch``."""
        spark = self.table.spark
        path = f"{self.quarantine_path}/{kind}"
        if not files.list_names(spark, path):
            return create_empty_df(
                spark,
                StructType.fromDDL("reason STRING, violations STRING, batch STRING"),
            )
        return spark.read.option("mergeSchema", True).parquet(path)


def build_records_table(spark: SparkSession, path: str, mapping: FieldMapping) -> Table:
    """Build the table definition for the typed run records at ``path``, with every column ``mapping`` reads."""
    return RUN_RECORDS.including(spark, path, mapping.record_schema.fields)


def ingest_events(
    events: DataFrame,
    records: Records,
    target: IngestTarget,
    pattern: EventPattern = JOB_STATE_CHANGES,
    batch: BatchId | None = None,
) -> DataFrame:
    """Upsert the current record of every run referenced by the events, and return the quarantined events.

    A rerun preserves all ids and changes only ``recorded_at``; with a ``batch``, it is fully idempotent.
    Rejected events are quarantined first, so they are never missing for a committed upsert.
    """
    with _cached_lookups(events, records, target, pattern) as lookups:
        rejected = target.quarantine(
            InputKind.EVENTS, get_rejected_events(events, lookups, pattern), batch
        )
        target.table.upsert(
            stamp_recorded_at(get_runs_to_write(lookups), target.write_time), batch
        )
    return rejected


def replay_events(
    events: DataFrame,
    records: Records,
    target: IngestTarget,
    pattern: EventPattern = JOB_STATE_CHANGES,
) -> DataFrame:
    """Replay historical events to repair the table, and return the upserted rows with their write ``outcome``."""
    tracked_columns = target.table.mapping.columns

    def with_write_outcomes(resolved: DataFrame) -> DataFrame:
        return materialize(
            resolved.withColumn("outcome", write_outcome(tracked_columns)).drop(
                "previous"
            )
        )

    with _cached_lookups(events, records, target, pattern) as lookups:
        target.quarantine(
            InputKind.EVENTS, get_rejected_events(events, lookups, pattern)
        )
        updates = stamp_recorded_at(get_runs_to_write(lookups), target.write_time)
        return target.table.upsert_and_log(
            updates, tracked_columns, with_write_outcomes
        )


@contextmanager
def _cached_lookups(
    events: DataFrame, records: Records, target: IngestTarget, pattern: EventPattern
) -> Iterator[DataFrame]:
    with cached(get_requested_run_keys(events, pattern)) as run_keys:
        if isinstance(records, KeyedTable):
            lookup_results = resolve_lookups(
                run_keys, records.read(around=run_keys), target.table.mapping
            )
        else:
            lookup_results = look_up_runs(run_keys, records, target.table.mapping)
        with cached(lookup_results) as lookups:
            yield lookups
