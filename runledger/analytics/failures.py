"""Failure patterns within a job over time and across jobs."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.runs import RUN_ORDER, has_outcome, failed, succeeded
from runledger.functions.text import first_line
from runledger.functions.times import (
    HOUR,
    periods_since_epoch,
    seconds_between,
    add_duration,
)
from runledger.operators import ordered
from runledger.operators.joins import join_lookup
from runledger.operators.metrics import ReportWindow, outcome_counts
from runledger.sources.scratch import materialize

BURST_SESSION_GAP = timedelta(minutes=30)


def failure_incidents(runs: DataFrame) -> DataFrame:
    """Group each job's consecutive failures into incidents and compute the time to the next success."""
    sequenced = ordered.scan(
        runs.filter(has_outcome()),
        ["job_name"],
        RUN_ORDER,
        successes_before=ordered.running_sum(succeeded().cast("int"), inclusive=False),
        after_failure=ordered.previous(failed()),
    )
    # An incident's failures and the success that ends it share the same count of prior successes.
    incidents = (
        sequenced.filter(failed() | F.col("after_failure"))
        .groupBy("job_name", "successes_before")
        .agg(
            F.min(F.struct(*RUN_ORDER, "error_message")).alias("first"),
            F.count_if(failed()).alias("failed_runs"),
            F.max(F.when(failed(), F.col("started_on"))).alias("last_failed_at"),
            F.max(F.when(succeeded(), F.col("started_on"))).alias("recovered_at"),
        )
    )
    return incidents.select(
        "job_name",
        F.col("first.job_run_id").alias("first_run_id"),
        F.col("first.started_on").alias("opened_at"),
        F.col("first.error_message").alias("first_error"),
        "failed_runs",
        "last_failed_at",
        "recovered_at",
        seconds_between("first.started_on", "recovered_at").alias("recovery_seconds"),
    )


def flaky_jobs(runs: DataFrame) -> DataFrame:
    """Measure how often each job's outcome flips between consecutive runs, to distinguish flaky from broken jobs."""
    lagged = ordered.scan(
        runs.filter(has_outcome()),
        ["job_name"],
        RUN_ORDER,
        after_failure=ordered.previous(failed()),
    )
    after_failure = F.col("after_failure")
    outcome_changed = after_failure != failed()
    job_stats = lagged.groupBy("job_name").agg(
        F.count("*").alias("decided_runs"),
        F.count_if(outcome_changed).alias("flips"),
        F.avg(outcome_changed.cast("int")).alias("flip_rate"),
        F.avg(F.when(after_failure, failed().cast("int"))).alias("fail_after_failure"),
        F.avg(F.when(~after_failure, failed().cast("int"))).alias("fail_after_success"),
    )
    return job_stats.filter(F.col("decided_runs") >= 2)


def failure_bursts(
    failures: DataFrame, gap: timedelta = BURST_SESSION_GAP
) -> DataFrame:
    """Sessionize each job's failure events into bursts, with consecutive events at most ``gap`` apart.

    Events in the same time bucket of length ``gap`` always share a burst. The window therefore runs
    over buckets instead of events, so its size is bounded by the time range.
    """
    bucketed = failures.withColumn(
        "slot", periods_since_epoch("event_time", gap // timedelta(microseconds=1))
    )
    buckets = bucketed.groupBy("job_name", "slot").agg(
        F.min("event_time").alias("from"), F.max("event_time").alias("to")
    )

    job_window = Window.partitionBy("job_name").orderBy("slot")
    continues_burst = F.col("from") <= add_duration(F.lag("to").over(job_window), gap)
    buckets = buckets.withColumn(
        "opens_at", F.when(continues_burst, None).otherwise(F.col("from"))
    )
    buckets = buckets.select(
        "job_name", "slot", F.max("opens_at").over(job_window).alias("first_failed_at")
    )

    bursts = join_lookup(bucketed, buckets, ["job_name", "slot"]).groupBy(
        "job_name", "first_failed_at"
    )
    return bursts.agg(
        F.max("event_time").alias("last_failed_at"),
        F.count_distinct("job_run_id").alias("failed_runs"),
    )


def error_signature(message: Column) -> Column:
    """Normalize a message's first line so repeated errors match: lowercase ASCII, mask digits and collapse spacing."""
    lowercased = F.translate(
        first_line(F.coalesce(message, F.lit(""))), ascii_uppercase, ascii_lowercase
    )
    return F.trim(
        F.regexp_replace(F.regexp_replace(lowercased, "[0-9]+", "#"), r"[ \t]+", " ")
    )


def error_signatures(runs: DataFrame, window: ReportWindow) -> DataFrame:
    """Group failures by :func:`error_signature`. ``is_new`` flags signatures first seen in the report window."""
    signature = error_signature(F.col("error_message")).alias("signature")
    job_signatures = (
        runs.filter(failed())
        .groupBy(signature, "job_name")
        .agg(
            F.count("*").alias("failures"),
            F.min("started_on").alias("first"),
            F.max("started_on").alias("last"),
        )
    )
    signatures = job_signatures.groupBy("signature").agg(
        F.sum("failures").alias("failure_count"),
        F.count("*").alias("job_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.min_by("job_name", F.struct(-F.col("failures"), "job_name")).alias("top_job"),
    )
    return signatures.select(
        *signatures.columns[:-1], window.covers("first_seen").alias("is_new"), "top_job"
    )


def shared_outages(
    runs: DataFrame, min_failed_jobs: int = 3, min_failed_share: float = 0.5
) -> DataFrame:
    """Find ranges of consecutive hours in which each hour's count and share of failed jobs meet the thresholds."""
    started_runs = runs.filter(F.col("started_on").isNotNull())
    hourly_counts = started_runs.groupBy(
        periods_since_epoch("started_on", HOUR).alias("hour"), "job_name"
    ).agg(*outcome_counts())
    hourly_counts = materialize(hourly_counts)

    has_failed = F.col("failure_count") > 0
    is_outage = F.count_if(has_failed) >= F.greatest(
        F.lit(min_failed_jobs), F.count("*") * min_failed_share
    )
    outage_hours = (
        hourly_counts.groupBy("hour").agg(is_outage.alias("is_bad")).filter("is_bad")
    )
    numbered = ordered.with_row_number(outage_hours, ["hour"], "number")
    outage_ids = numbered.select(
        "hour", (F.col("hour") - F.col("number")).alias("outage")
    )

    outages = join_lookup(hourly_counts, outage_ids, ["hour"]).groupBy("outage")
    return outages.agg(
        F.timestamp_micros(F.min("hour") * HOUR).alias("outage_start"),
        F.timestamp_micros((F.max("hour") + 1) * HOUR).alias("outage_end"),
        F.sum("total_runs").alias("total_runs"),
        F.sum("failure_count").alias("failure_count"),
        F.count_distinct(F.when(has_failed, F.col("job_name"))).alias("failed_jobs"),
    ).drop("outage")
