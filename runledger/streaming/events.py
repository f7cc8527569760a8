"""Streaming views of the event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import utc_hour
from runledger.operators.events import (
    EVENT_DEDUP_KEYS,
    JOB_STATE_CHANGES,
    filter_accepted_events,
    has_run_keys,
)
from runledger.operators.lookup import Outcome
from runledger.sources.sinks import BatchId, log_batch
from runledger.streaming.monitor import Monitor, deduplicate_stream, add_stored_counts


class CleanEventLog(Monitor):
    """A deduplicated log of valid events. Events with missing run keys are written to ``quarantine``."""

    schema = "event_id STRING, event_time TIMESTAMP, account STRING, job_name STRING, job_run_id STRING, state STRING"
    keys = ()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.filter(JOB_STATE_CHANGES.matches()).select(*EVENT_DEDUP_KEYS)
        )

    def _store(self, changes_df: DataFrame, batch: BatchId) -> None:
        invalid_df = changes_df.filter(~has_run_keys()).withColumn(
            "reason", F.lit(Outcome.INVALID)
        )
        log_batch(invalid_df, f"{self.path}/quarantine", batch.label)
        self.result.merge(changes_df.filter(has_run_keys()), batch)


class HourlyStateCounts(Monitor):
    """Exact counts of events and distinct jobs per UTC hour and state."""

    schema = "hour_start TIMESTAMP, state STRING, event_count BIGINT, job_count BIGINT"
    keys = ("hour_start", "state")

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        # Emit two rows per delivery: the event key to count distinct events, and a null marker to count distinct jobs.
        event_key = F.explode(F.array(F.struct(*EVENT_DEDUP_KEYS), F.lit(None))).alias(
            "event"
        )
        hour_start = utc_hour("event_time").alias("hour_start")
        return deduplicate_stream(
            filter_accepted_events(stream_df).select(
                hour_start, "state", "job_name", event_key
            )
        )

    def _store(self, changes_df: DataFrame, batch: BatchId) -> None:
        batch_counts_df = changes_df.groupBy(*self.keys).agg(
            F.count("event").alias("event_count"),
            F.count_if(F.col("event").isNull()).alias("job_count"),
        )
        self.result.merge(add_stored_counts(batch_counts_df, self.result), batch)
