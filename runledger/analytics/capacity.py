"""Run cost and shared capacity utilization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import floor_div
from runledger.functions.runs import failed, has_active_period, usage_seconds
from runledger.functions.times import (
    DAY,
    HOUR,
    SECOND,
    periods_since_epoch,
    seconds_between,
    utc_date,
)
from runledger.operators import ordered
from runledger.sources.scratch import materialize

_USAGE_TYPE = "decimal(38,4)"
_HOURS_PER_ARRAY = 1024


def capacity_usage_rollup(runs: DataFrame) -> DataFrame:
    """Aggregate total and failed-run usage at each ``grain``: 'job_day', 'job', 'day' and 'all'.

    Runs are pre-aggregated by job and day, since a cube replicates its input once per grain.
    """
    daily_job_totals = runs.groupBy(
        "job_name", utc_date("started_on").alias("start_date")
    ).agg(
        F.count("*").alias("runs"),
        F.count("dpu_seconds").alias("metered"),
        F.sum(usage_seconds()).alias("used"),
        F.sum(F.when(failed(), usage_seconds()).otherwise(0)).alias("wasted"),
    )
    grain = F.lit(["job_day", "job", "day", "all"])[F.grouping_id().cast("int")]
    totals = daily_job_totals.cube("job_name", "start_date").agg(
        F.sum("runs").alias("total_runs"),
        (F.sum("runs") - F.sum("metered")).alias("unmetered_runs"),
        F.sum("used").cast(_USAGE_TYPE).alias("used_dpu_seconds"),
        F.sum("wasted").cast(_USAGE_TYPE).alias("failed_dpu_seconds"),
        grain.alias("grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def costliest_jobs(runs: DataFrame) -> DataFrame:
    """Rank all jobs by usage, with their individual and cumulative shares of the total."""
    job_usage = materialize(
        runs.groupBy("job_name").agg(
            F.sum(usage_seconds()).cast(_USAGE_TYPE).alias("used_dpu_seconds")
        )
    )
    usage = F.col("used_dpu_seconds")
    ranked = ordered.scan(
        job_usage,
        [],
        [-usage, "job_name"],
        cost_rank=ordered.position(),
        so_far=ordered.running_sum(usage),
        total=ordered.group_sum(usage),
    )
    total = F.col("total").cast("double")
    return ranked.select(
        *job_usage.columns,
        "cost_rank",
        F.try_divide(usage, total).alias("usage_share"),
        F.try_divide("so_far", total).alias("cumulative_share"),
    )


def hourly_capacity_load(runs: DataFrame) -> DataFrame:
    """Compute active runs, active jobs, run time and mean capacity for each UTC hour.

    Runs are pre-aggregated by job and hour range before being exploded into hours. Each run
    contributes a full hour to every hour in its range, minus the unused parts of the first and last.
    """
    start = F.unix_micros("started_on")
    end = F.unix_micros("completed_on")
    unused_first, unused_last = (
        F.pmod(micros, HOUR).cast("decimal(10,0)") for micros in (start, -end)
    )
    weights = {
        "runs": F.lit(1).cast("decimal(1,0)"),
        "capacity": F.zeroifnull("max_capacity"),
    }
    totals = [
        F.struct(
            F.sum(weight).alias("total"),
            F.sum(weight * unused_first).alias("unused_first"),
            F.sum(weight * unused_last).alias("unused_last"),
        ).alias(name)
        for name, weight in weights.items()
    ]
    bounds = [
        floor_div(start, HOUR).alias("first"),
        floor_div(end - 1, HOUR).alias("last"),
    ]
    hour_ranges = (
        runs.filter(has_active_period()).groupBy("job_name", *bounds).agg(*totals)
    )

    # Explode in two steps to bound the array size, even for extremely long runs.
    chunks = hour_ranges.withColumn(
        "chunk", F.explode(F.sequence("first", "last", F.lit(_HOURS_PER_ARRAY)))
    )
    chunk_end = F.least("last", F.col("chunk") + (_HOURS_PER_ARRAY - 1))
    hours = chunks.withColumn("hour", F.explode(F.sequence("chunk", chunk_end)))

    def sum_weighted_micros(weight: Column) -> Column:
        unused_before_start = F.when(
            F.col("hour") == F.col("first"), weight["unused_first"]
        ).otherwise(0)
        unused_after_end = F.when(
            F.col("hour") == F.col("last"), weight["unused_last"]
        ).otherwise(0)
        return F.sum(
            weight["total"] * HOUR - unused_before_start - unused_after_end
        ).cast("double")

    return hours.groupBy(
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start")
    ).agg(
        F.sum("runs.total").cast("bigint").alias("active_runs"),
        F.count_distinct("job_name").alias("active_jobs"),
        (sum_weighted_micros(F.col("runs")) / SECOND).alias("busy_seconds"),
        (sum_weighted_micros(F.col("capacity")) / HOUR).alias("mean_capacity"),
    )


def peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute each UTC date's peak run concurrency, when it was first reached, and the peak capacity in use.

    The load is a running sum over all start and end events. A zero-delta event is added at each
    midnight within a run, so each date includes the load carried over from the previous day.
    """
    active_runs = runs.filter(has_active_period())
    step = F.col("step")
    deltas = _explode_start_end_events(active_runs).select(
        "at", step, (step * F.zeroifnull("max_capacity")).alias("capacity")
    )

    first_day = periods_since_epoch("started_on", DAY)
    last_day = floor_div(F.unix_micros("completed_on") - 1, DAY)
    carryover_days = active_runs.filter(first_day < last_day).select(
        F.explode(F.sequence(first_day + 1, last_day)).alias("day")
    )
    midnights = carryover_days.select(
        F.timestamp_micros(F.col("day") * DAY).alias("at")
    )

    net_deltas = deltas.unionByName(midnights, allowMissingColumns=True).groupBy("at")
    net_deltas = materialize(
        net_deltas.agg(F.sum(step).alias("step"), F.sum("capacity").alias("capacity"))
    )
    load = ordered.scan(
        net_deltas,
        [],
        ["at"],
        running=ordered.running_sum(step),
        held=ordered.running_sum("capacity"),
    )
    return (
        load.filter(F.col("running") > 0)
        .groupBy(utc_date("at").alias("active_date"))
        .agg(
            F.max("running").alias("peak_runs"),
            F.min_by("at", F.struct(-F.col("running"), "at")).alias("peak_at"),
            F.max("held").cast("decimal(38,2)").alias("peak_capacity"),
        )
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs of the same job were active, counting overlaps without a self-join."""
    is_start = F.col("step") > 0
    events_with_overlaps = ordered.scan(
        _explode_start_end_events(runs.filter(has_active_period())),
        ["job_name"],
        ["at", "step", "job_run_id"],
        rival_count=ordered.running_sum("step", inclusive=False),
        rivals_end=ordered.running_max("completed_on", inclusive=False),
    )
    return events_with_overlaps.filter(is_start & (F.col("rival_count") > 0)).select(
        "job_run_id",
        "job_name",
        F.col("at").alias("started_on"),
        "rival_count",
        seconds_between("at", F.least("completed_on", "rivals_end")).alias(
            "overlap_seconds"
        ),
    )


def _explode_start_end_events(runs: DataFrame) -> DataFrame:
    """Explode each run into a start event (``step`` 1) and an end event (``step`` -1), with timestamp ``at``."""
    events = F.stack(
        F.lit(2), F.col("started_on"), F.lit(1), F.col("completed_on"), F.lit(-1)
    )
    return runs.select("*", events.alias("at", "step"))
