"""Streaming failure alerts, available ahead of the daily report."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.analytics.failures import BURST_SESSION_GAP, failure_bursts
from runledger.functions.times import add_duration, utc_hour
from runledger.operators.events import (
    EVENT_DEDUP_KEYS,
    RUN_KEYS,
    filter_accepted_events,
)
from runledger.operators.joins import join_lookup, get_time_bounds, within_time_bounds
from runledger.sources.scratch import cached
from runledger.sources.sinks import BatchId
from runledger.streaming.monitor import Monitor, deduplicate_stream, add_stored_counts
from runledger.vocabulary import TERMINAL_STATES, FAILED


class FailureRateAlerts(Monitor):
    """Alert on sliding windows in which a job's failure count and failure rate reach their thresholds.

    Windows are ``hours`` long, slide hourly and count only ended runs. A late event can raise or retract an alert.
    """

    schema = """job_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, ended_count BIGINT,
                failure_count BIGINT, failure_share DOUBLE"""
    keys = ("job_name", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours: int = 6,
        min_failures: int = 3,
        min_share: float = 0.5,
    ) -> None:
        super().__init__(spark, path)
        self._hours = hours
        self._min_failures = min_failures
        self._min_share = min_share
        self._windows = self._table("windows", self.keys, cluster_by="window_start")

    def _changes(self, stream: DataFrame) -> DataFrame:
        terminal_events = filter_accepted_events(stream).filter(
            F.col("state").isin(*TERMINAL_STATES)
        )
        return deduplicate_stream(terminal_events.select(*EVENT_DEDUP_KEYS)).select(
            "job_name", "event_time", "state"
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        starts = [
            add_duration(utc_hour("event_time"), timedelta(hours=-offset))
            for offset in range(self._hours)
        ]
        windows = changes.withColumn(
            "window_start", F.explode(F.array(*starts))
        ).groupBy(*self.keys)
        counts = [
            F.count("*").alias("ended_count"),
            F.count_if(F.col("state") == FAILED).alias("failure_count"),
        ]
        with cached(windows.agg(*counts)) as deltas, cached(
            add_stored_counts(deltas, self._windows)
        ) as totals:
            # Failure counts never decrease, so a window below the minimum has no earlier alert to retract.
            candidates = totals.filter(
                F.col("failure_count") >= self._min_failures
            ).withColumns(
                {
                    "window_end": add_duration(
                        "window_start", timedelta(hours=self._hours)
                    ),
                    "failure_share": F.col("failure_count") / F.col("ended_count"),
                }
            )
            should_alert = F.col("failure_share") >= self._min_share
            self.result.merge(
                candidates.filter(should_alert),
                batch,
                removed=candidates.filter(~should_alert),
            )
            self._windows.merge(totals, batch)


class FailureBursts(Monitor):
    """Sessionize each job's failures into bursts, so that each burst needs only one notification.

    Each micro-batch recomputes only the time range affected by its failures, per job.
    A late failure can merge two bursts into one.
    """

    schema = "job_name STRING, first_failed_at TIMESTAMP, last_failed_at TIMESTAMP, failed_runs BIGINT"
    keys = ("job_name", "first_failed_at")
    cluster_by = "last_failed_at"

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = BURST_SESSION_GAP
    ) -> None:
        super().__init__(spark, path)
        self._gap = gap
        self._failures = self._table(
            "failures", [*RUN_KEYS, "event_time"], cluster_by="event_time"
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return (
            filter_accepted_events(stream)
            .filter(F.col("state") == FAILED)
            .select(*RUN_KEYS, "event_time")
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        self._failures.merge(changes.distinct(), batch)

        since, until = F.col("since"), F.col("until")
        batch_ranges = changes.groupBy("job_name").agg(
            F.min("event_time").alias("since"), F.max("event_time").alias("until")
        )
        within_gap = (add_duration("last_failed_at", self._gap) >= since) & (
            add_duration("first_failed_at", -self._gap) <= until
        )
        earliest, latest = get_time_bounds(changes, "event_time")
        stored = self.result.read().filter(
            F.col("last_failed_at") >= add_duration(earliest, -self._gap)
        )
        stored = stored.filter(
            F.col("first_failed_at") <= add_duration(latest, self._gap)
        )
        affected_bursts = stored.join(batch_ranges, "job_name").filter(within_gap)
        ranges_by_job = batch_ranges.union(
            affected_bursts.select("job_name", "first_failed_at", "last_failed_at")
        ).groupBy("job_name")

        with cached(
            ranges_by_job.agg(F.min(since).alias("since"), F.max(until).alias("until"))
        ) as affected_ranges:
            bounds = affected_ranges.select(
                F.explode(F.array(since, until)).alias("event_time")
            )
            candidates = self._failures.read().filter(
                within_time_bounds(bounds, "event_time")
            )
            in_range = join_lookup(candidates, affected_ranges, ["job_name"]).filter(
                F.col("event_time").between(since, until)
            )
            with cached(in_range) as failures, cached(
                failure_bursts(failures, self._gap)
            ) as bursts:
                self.result.merge(
                    bursts,
                    batch,
                    removed=affected_bursts.join(bursts, list(self.keys), "left_anti"),
                )
