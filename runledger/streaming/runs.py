"""Streaming monitors for individual runs, derived only from events.

Each keeps min/max aggregates per run, so out-of-order and duplicate events do not affect the result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.times import seconds_between, add_duration
from runledger.operators.events import (
    RUN_KEYS,
    filter_accepted_events,
    open_state_order,
)
from runledger.operators.joins import upsert_rows
from runledger.sources.scratch import cached
from runledger.sources.sinks import BatchId
from runledger.streaming.monitor import Monitor
from runledger.vocabulary import TERMINAL_STATES, ACTIVE_STATES, RUNNING


class ActiveRuns(Monitor):
    """Track runs that are still active. Late events never reopen a run that has reached a terminal state."""

    schema = "job_name STRING, job_run_id STRING, state STRING, open_since TIMESTAMP, last_event_at TIMESTAMP"
    keys = RUN_KEYS

    def _changes(self, stream: DataFrame) -> DataFrame:
        state = F.col("state")
        events = filter_accepted_events(stream).filter(
            state.isin(*ACTIVE_STATES, *TERMINAL_STATES)
        )
        return events.groupBy(*RUN_KEYS).agg(
            F.max_by(state, F.struct("event_time", open_state_order())).alias("state"),
            F.min("event_time").alias("open_since"),
            F.max("event_time").alias("last_event_at"),
            F.bool_or(state.isin(*TERMINAL_STATES)).alias("ended"),
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        self.result.merge(
            changes.filter(~F.col("ended")).drop("ended"),
            batch,
            removed=changes.filter("ended"),
        )


class RunLifecycles(Monitor):
    """Track each run's start and end times, and whether it is ``overdue``.

    The current time is the maximum event time across the stream, so any event can make another run overdue.
    Runs that may still become overdue are kept in a small, separate state table.
    """

    schema = """job_name STRING, job_run_id STRING, running_at TIMESTAMP, ended_at TIMESTAMP, end_state STRING,
                elapsed_seconds DOUBLE, overdue BOOLEAN"""
    keys = RUN_KEYS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_duration: timedelta = timedelta(hours=2),
    ) -> None:
        super().__init__(spark, path)
        self._allowance = max_duration
        self._watched = self._table("watched", RUN_KEYS)

    def _changes(self, stream: DataFrame) -> DataFrame:
        state = F.col("state")
        event_time = F.col("event_time")
        # Also aggregate every event under a null run key, which tracks the stream's maximum event time.
        events = filter_accepted_events(stream).withColumn(
            "run", F.explode(F.array(F.struct(*RUN_KEYS), F.lit(None)))
        )
        end = F.struct(event_time.alias("ended_at"), state.alias("end_state"))
        return events.groupBy("run").agg(
            F.min(F.when(state == RUNNING, event_time)).alias("running_at"),
            F.min(F.when(state.isin(*TERMINAL_STATES), end)).alias("end"),
            F.max(event_time).alias("last_event_at"),
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        max_event_time = changes.agg(F.max("last_event_at")).scalar()
        updated_runs = changes.filter(F.col("run").isNotNull()).select(
            "run.*", "running_at", "end.*"
        )
        updated_runs = updated_runs.dropna(how="all", subset=["running_at", "ended_at"])
        self._watched.create_if_absent(updated_runs.schema)

        deadline = add_duration("running_at", self._allowance)
        is_overdue = F.coalesce(
            F.coalesce("ended_at", max_event_time) > deadline, F.lit(False)
        )
        overdue_runs = self._watched.read().filter(is_overdue)
        lifecycles = upsert_rows(overdue_runs, updated_runs, RUN_KEYS).withColumns(
            {
                "elapsed_seconds": seconds_between("running_at", "ended_at"),
                "overdue": is_overdue,
            }
        )
        with cached(lifecycles) as runs:
            self.result.merge(runs, batch)
            is_pending = (
                F.col("running_at").isNotNull()
                & F.col("ended_at").isNull()
                & ~F.col("overdue")
            )
            self._watched.merge(
                runs.filter(is_pending).select(*updated_runs.columns),
                batch,
                removed=runs.filter(~is_pending),
            )
