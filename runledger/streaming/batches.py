"""Micro-batch processing with batch ids that let target tables detect replays."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.session import preferring
from runledger.sources import files
from runledger.sources.sinks import BatchId
from runledger.sources.tables import create_empty_df

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, BatchId], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``. Aggregations emit only the updated rows.

    With a trigger ``interval``, such as "1 minute", the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers restart at 0 for a new checkpoint, so include the query id in the batch id.
        query_id = json.loads(files.read_bytes(spark, f"{checkpoint_path}/metadata"))[
            "id"
        ]
        # The union rebinds the batch to the outer session, since AQE is disabled in the stream's own session.
        handler(
            create_empty_df(spark, batch_df.schema).union(batch_df),
            BatchId(query_id, batch_number),
        )

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with preferring(spark, _STATE_SETTINGS):
        return writer.foreachBatch(process_batch).start()
