"""Health checks for jobs and runs, including those excluded from the report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.runs import RUN_ORDER, failed, succeeded
from runledger.functions.times import SECOND, timestamp_lit, seconds_between
from runledger.operators import ordered, quantiles
from runledger.operators.groups import GroupStrategy, apply_per_group
from runledger.operators.joins import join_lookup, key_filter
from runledger.operators.latest import get_current_records
from runledger.operators.mapping import RUN_ID
from runledger.operators.metrics import ReportWindow, last_run_columns, run_summary
from runledger.sources.scratch import materialize
from runledger.vocabulary import ACTIVE_STATES

DEFAULT_TIMEOUT_MINUTES = 2880


def job_status_board(runs: DataFrame, window: ReportWindow) -> DataFrame:
    """Return each job's latest run status, last success time and failure count since that success."""
    sort_key = F.struct(*RUN_ORDER)
    jobs = materialize(
        runs.groupBy("job_name").agg(
            F.max(run_summary()).alias("last_run"),
            F.max(F.when(succeeded(), sort_key)).alias("last_success"),
        )
    )
    failures = join_lookup(
        runs.filter(failed()), jobs.select("job_name", "last_success"), ["job_name"]
    )
    failures_since_success = failures.filter(
        F.col("last_success").isNull() | (sort_key > F.col("last_success"))
    )
    return jobs.join(
        failures_since_success.groupBy("job_name").count(), "job_name", "left"
    ).select(
        "job_name",
        F.col("last_run.job_run_id").alias("last_run_id"),
        *last_run_columns(),
        F.col("last_success.started_on").alias("last_success_time"),
        F.zeroifnull("count").alias("failures_since_success"),
        window.covers("last_run.started_on").alias("in_report"),
    )


def stuck_runs(runs: DataFrame, records: DataFrame, as_of: datetime) -> DataFrame:
    """Find stored runs that are still active past their timeout.

    The ``verdict`` is 'hung' if the job service also reports the run as active, 'stale_row' if the
    run ended but the table was not updated, and 'unknown' if the service reports no state.
    """
    active_runs = runs.filter(F.col("job_state").isin(*ACTIVE_STATES))
    active_run_records = key_filter(active_runs.select(RUN_ID))(records)
    current_records = get_current_records(
        active_run_records, "job_state", "timeout_minutes"
    )
    state = F.col("current_state")
    verdict = (
        F.when(state.isNull(), "unknown")
        .when(state.isin(*ACTIVE_STATES), "hung")
        .otherwise("stale_row")
    )
    classified_runs = active_runs.join(
        current_records.withColumnRenamed("job_state", "current_state"), RUN_ID, "left"
    ).select(
        RUN_ID,
        "job_name",
        "job_state",
        seconds_between(
            F.coalesce("started_on", "recorded_at"), timestamp_lit(as_of)
        ).alias("open_seconds"),
        F.coalesce("timeout_minutes", F.lit(DEFAULT_TIMEOUT_MINUTES)).alias(
            "limit_minutes"
        ),
        state,
        verdict.alias("verdict"),
    )
    return classified_runs.filter(F.col("open_seconds") > F.col("limit_minutes") * 60.0)


def overdue_jobs(
    runs: DataFrame, as_of: datetime, gap_multiplier: int = 3, min_starts: int = 4
) -> DataFrame:
    """Find jobs that have not started for more than ``gap_multiplier`` times their median gap between starts."""

    def compute_gap_stats(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        lagged = strategy.scan(
            df.distinct(), ["started_on"], start_before=ordered.previous("started_on")
        )
        gaps = quantiles.build_distribution(
            lagged,
            strategy,
            F.unix_micros("started_on") - F.unix_micros("start_before"),
        )
        median_gaps = gaps.agg(
            quantiles.median().alias("usual_gap"),
            (quantiles.size() + 1).alias("starts"),
        )
        return median_gaps.join(
            df.groupBy("job_name").agg(F.max("started_on").alias("last_run_time")),
            "job_name",
        )

    past_starts = runs.filter(F.col("started_on") <= timestamp_lit(as_of)).select(
        "job_name", "started_on"
    )
    micros_since_last_run = F.unix_micros(timestamp_lit(as_of)) - F.unix_micros(
        "last_run_time"
    )
    return (
        apply_per_group(past_starts, ["job_name"], compute_gap_stats)
        .filter(
            (F.col("starts") >= min_starts)
            & (micros_since_last_run > F.col("usual_gap") * gap_multiplier)
        )
        .select(
            "job_name",
            "last_run_time",
            (F.col("usual_gap").cast("double") / SECOND).alias("usual_gap_seconds"),
            (micros_since_last_run / SECOND).alias("silent_seconds"),
        )
    )
