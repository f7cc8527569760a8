"""Streaming ingestion of job runs."""

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger.operators.events import JOB_STATE_CHANGES, EventPattern
from runledger.operators.latest import latest_per_key
from runledger.operators.lookup import prepare_lookup_records
from runledger.operators.mapping import RUN_ID, FieldMapping
from runledger.plans.ingest import IngestTarget, ingest_events
from runledger.sources.sinks import BatchId
from runledger.storage.keyed_table import KeyedTable
from runledger.streaming.batches import start_foreach_batch


def start_ingest(
    events: DataFrame,
    records: DataFrame,
    target: IngestTarget,
    checkpoint_path: str,
    pattern: EventPattern = JOB_STATE_CHANGES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest record of each run referenced in the ``events`` stream.

    ``records`` is also a stream, of typed run records or JSON exports. Each micro-batch of events first
    loads the records that arrived since the previous one, then reads only the buckets containing its
    runs from the record and run tables. Cost therefore scales with batch size, not with the feed's history.
    """

    def ingest_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if not target.table.has_merged(batch):
            latest_records = upsert_latest_records(
                records, target.table.mapping, f"{checkpoint_path}/records"
            )
            ingest_events(batch_df, latest_records, target, pattern, batch)

    target.table.ensure()
    return start_foreach_batch(events, checkpoint_path, ingest_batch, interval)


def upsert_latest_records(
    records: DataFrame, mapping: FieldMapping, path: str
) -> KeyedTable:
    """Upsert each run's latest record from the ``records`` stream into a table under ``path``.

    The table stores only the columns the mapping reads. A mapping that reads other columns gets a separate table.
    """
    keyed_records = prepare_lookup_records(records, mapping)
    versioned_path = (
        f"{path}/{zlib.crc32(keyed_records.schema.simpleString().encode()):08x}"
    )
    table = KeyedTable(records.sparkSession, f"{versioned_path}/current", [RUN_ID])
    table.create_if_absent(keyed_records.schema)

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        stored_ids = table.read(around=batch_df).select(
            RUN_ID, F.col("record_id").alias("_known_id")
        )
        incoming = latest_per_key(batch_df, [RUN_ID], ["record_id"]).join(
            stored_ids, RUN_ID, "left"
        )
        updates = incoming.filter(
            F.col("_known_id").isNull() | (F.col("record_id") > F.col("_known_id"))
        )
        table.merge(updates.drop("_known_id"), batch)

    start_foreach_batch(
        keyed_records, f"{versioned_path}/checkpoint", upsert_batch
    ).awaitTermination()
    return table
