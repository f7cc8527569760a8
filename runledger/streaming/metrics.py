"""Per-job report metrics, updated incrementally from a stream of run records."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.numbers import finite_or_null
from runledger.functions.times import (
    DAY,
    timestamp_lit,
    periods_since_epoch,
    add_duration,
)
from runledger.operators.joins import key_filter
from runledger.operators.latest import get_current_records
from runledger.operators.mapping import RUN_ID
from runledger.operators.metrics import (
    REPORT_COLUMNS,
    ReportWindow,
    merge_aggregates,
    last_run_columns,
    aggregate_runs,
)
from runledger.sources.scratch import cached
from runledger.sources.sinks import BatchId
from runledger.streaming.monitor import Monitor
from runledger.vocabulary import WINDOW_DAYS

_RUN_COLUMNS = (
    RUN_ID,
    "job_name",
    "job_state",
    "started_on",
    "execution_time_seconds",
    "error_message",
)
_JOB_DAY_KEYS = ["job_name", "day"]


class LiveJobMetrics(Monitor):
    """Maintain per-job metrics over the ``days`` before ``as_of``, which defaults to the time of each read.

    Only a run's latest record counts. A new record can move the run to another job or out of the
    window, and a job's last run cannot be derived by subtraction. The runs in the window are therefore
    stored along with aggregates per job and day, and each micro-batch recomputes the affected days.
    """

    schema = """job_name STRING, total_runs BIGINT, success_count BIGINT, failure_count BIGINT,
                last_run_state STRING, last_run_time TIMESTAMP, avg_execution_time_seconds DOUBLE,
                last_error_message STRING"""
    keys = ("job_name",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of: datetime | None = None,
        days: int = WINDOW_DAYS,
    ) -> None:
        super().__init__(spark, path)
        self._as_of = as_of
        self._days = days
        self._runs = self._table("runs", [RUN_ID], cluster_by="started_on")
        self._tallies = self._table("tallies", _JOB_DAY_KEYS)

    def read(self) -> DataFrame:
        """Return the metrics. A rolling window is applied at read time, since runs expire even without new records."""
        if self._as_of or not self._tallies.exists():
            return super().read()
        window = ReportWindow(datetime.now(timezone.utc), self._days)
        first_day = periods_since_epoch(timestamp_lit(window.start), DAY)
        first_day_runs = self._runs.read().filter(
            window.covers() & (F.col("started_on") < _start_of_day(first_day + 1))
        )
        return _summarize(
            self._tallies.read()
            .filter(F.col("day") > first_day)
            .unionByName(_aggregate_daily(first_day_runs))
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp is the micro-batch timestamp and does not change on replay.
        now = timestamp_lit(self._as_of) if self._as_of else F.current_timestamp()
        return get_current_records(stream, *_RUN_COLUMNS).withColumn(
            "cutoff", add_duration(now, timedelta(days=-self._days))
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        start = F.col("started_on")
        cutoff = F.timestamp_micros(
            F.lit(changes.select(F.unix_micros("cutoff")).first()[0])
        )
        incoming = changes.filter(
            F.col("job_name").isNotNull() & (start >= cutoff)
        ).select(*_RUN_COLUMNS)
        self._runs.create_if_absent(incoming.schema)
        self._tallies.create_if_absent(_aggregate_daily(incoming).schema)
        replaced = (
            self._runs.read(around=changes)
            .join(changes, RUN_ID, "left_semi")
            .filter(start >= cutoff)
        )
        expired = self._runs.read().filter(start < cutoff)

        with cached(
            replaced.unionByName(expired).select(RUN_ID, "job_name", start)
        ) as stale:
            affected_keys = (
                _with_day(stale.union(incoming.select(*stale.columns)))
                .select(*_JOB_DAY_KEYS)
                .distinct()
            )
            first_day, last_day = map(
                F.lit, affected_keys.agg(F.min("day"), F.max("day")).first()
            )
            candidates = self._runs.read().filter(
                (start >= _start_of_day(first_day))
                & (start < _start_of_day(last_day + 1))
            )
            unchanged = (
                key_filter(affected_keys)(_with_day(candidates))
                .join(stale, RUN_ID, "left_anti")
                .drop("day")
            )
            with cached(
                _aggregate_daily(unchanged.unionByName(incoming))
            ) as recomputed:
                self._store_metrics(recomputed, affected_keys, batch)
                self._tallies.merge(
                    recomputed,
                    batch,
                    removed=affected_keys.join(recomputed, _JOB_DAY_KEYS, "left_anti"),
                )
            self._runs.merge(
                incoming, batch, removed=stale.join(incoming, RUN_ID, "left_anti")
            )

    def _store_metrics(
        self, recomputed: DataFrame, affected_keys: DataFrame, batch: BatchId
    ) -> None:
        updated_keys = affected_keys.union(recomputed.select(*_JOB_DAY_KEYS))
        jobs = updated_keys.select("job_name").distinct()
        unchanged_days = (
            self._tallies.read()
            .join(jobs, "job_name", "left_semi")
            .join(updated_keys, _JOB_DAY_KEYS, "left_anti")
        )
        metrics = _summarize(unchanged_days.unionByName(recomputed))
        self.result.merge(
            metrics, batch, removed=jobs.join(metrics, "job_name", "left_anti")
        )


def _start_of_day(day: Column) -> Column:
    return F.timestamp_micros(day.cast("bigint") * DAY)


def _with_day(runs: DataFrame) -> DataFrame:
    return runs.withColumn("day", periods_since_epoch("started_on", DAY))


def _aggregate_daily(runs: DataFrame) -> DataFrame:
    cleaned_runs = runs.withColumn(
        "execution_time_seconds", finite_or_null(F.col("execution_time_seconds"))
    )
    return aggregate_runs(_with_day(cleaned_runs), *_JOB_DAY_KEYS)


def _summarize(daily_aggregates: DataFrame) -> DataFrame:
    mean = F.try_divide("duration_sum", "timed_runs").alias(
        "avg_execution_time_seconds"
    )
    return (
        merge_aggregates(daily_aggregates, "job_name")
        .select("*", mean, *last_run_columns())
        .select(*REPORT_COLUMNS)
    )
