"""Comparisons of report metrics across windows and over time."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.numbers import percentage
from runledger.functions.times import timestamp_lit
from runledger.operators.metrics import (
    COUNT_COLUMNS,
    ReportWindow,
    duration_totals,
    mean_duration,
    outcome_counts,
    rank_jobs,
    rank_order,
    aggregate_rolling_windows,
    filter_to_window,
)
from runledger.vocabulary import REPORT_HOUR, TOP_JOBS


def multi_window_metrics(
    runs: DataFrame, as_of: datetime, lengths: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute per-job and overall (null ``job_name``) metrics for several window lengths, given in days.

    Each run is counted once, in the shortest window that contains it. Longer windows sum those partial aggregates.
    """
    lengths = sorted(set(lengths))
    shortest = F.coalesce(
        *[F.when(ReportWindow(as_of, days).covers(), days) for days in lengths]
    )
    grouped = filter_to_window(runs, ReportWindow(as_of, lengths[-1])).groupBy(
        "job_name", shortest.alias("shortest")
    )
    exploded = (
        grouped.agg(*outcome_counts(), *duration_totals())
        .withColumn(
            "window_days",
            F.explode(F.filter(F.lit(lengths), lambda days: days >= F.col("shortest"))),
        )
        .withColumn("job_name", F.explode(F.array("job_name", F.lit(None))))
    )
    placeholder_rows = runs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(lengths)).alias("window_days")
    )
    sums = [
        F.zeroifnull(F.sum(column)).alias(column)
        for column in (*COUNT_COLUMNS, "duration_sum", "timed_runs")
    ]
    totals = (
        exploded.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("window_days", "job_name")
        .agg(*sums)
    )
    success_rate = percentage(F.col("success_count"), F.col("total_runs")).alias(
        "success_rate"
    )
    return totals.select(
        "window_days", "job_name", *COUNT_COLUMNS, success_rate, mean_duration()
    )


def week_over_week_changes(runs: DataFrame, window: ReportWindow) -> DataFrame:
    """Compare each job's run count, failure count and rank with the previous window, and label its ``trend``."""
    recent_runs = filter_to_window(runs, ReportWindow(window.as_of, 2 * window.days))
    ranked = rank_jobs(
        recent_runs.groupBy(window.covers().alias("is_now"), "job_name").agg(
            *outcome_counts()
        ),
        ["is_now"],
    )

    def get_window_value(column: str, is_current: bool) -> Column:
        return F.max(F.when(F.col("is_now") == is_current, F.col(column)))

    jobs = ranked.groupBy("job_name").agg(
        F.zeroifnull(get_window_value("total_runs", True)).alias("runs_now"),
        F.zeroifnull(get_window_value("total_runs", False)).alias("runs_before"),
        F.zeroifnull(get_window_value("failure_count", True)).alias("failures_now"),
        F.zeroifnull(get_window_value("failure_count", False)).alias("failures_before"),
        get_window_value("job_rank", True).alias("rank_now"),
        get_window_value("job_rank", False).alias("rank_before"),
    )
    # Cross-multiply to compare the two failure rates exactly.
    current = F.col("failures_now").cast("decimal(19,0)") * F.col("runs_before")
    previous = F.col("failures_before").cast("decimal(19,0)") * F.col("runs_now")
    trend = F.when(F.col("runs_before") == 0, "new").when(
        F.col("runs_now") == 0, "gone"
    )
    return jobs.withColumn(
        "trend",
        trend.when(current > previous, "worse")
        .when(current < previous, "better")
        .otherwise("same"),
    )


def chronic_top_failures(
    runs: DataFrame, first_date: date, last_date: date, top_jobs: int = TOP_JOBS
) -> DataFrame:
    """Summarize the top failing jobs over a range of report dates: days listed, best rank and longest streak."""
    first_as_of, last_as_of = (
        datetime.combine(day, time(REPORT_HOUR)) for day in (first_date, last_date)
    )
    runs_in_range = filter_to_window(runs, ReportWindow(first_as_of)).filter(
        F.col("started_on") < timestamp_lit(last_as_of)
    )
    reports = aggregate_rolling_windows(runs_in_range).filter(
        F.col("report_date").between(first_date, last_date)
    )

    # Spark applies the row_number limit before the shuffle, so each task shuffles only its top rows per date.
    rank = F.row_number().over(Window.partitionBy("report_date").orderBy(*rank_order()))
    top_ranked = reports.select("report_date", "job_name", rank.alias("rank")).filter(
        F.col("rank") <= top_jobs
    )

    streak_id = F.date_sub(
        "report_date",
        F.row_number().over(Window.partitionBy("job_name").orderBy("report_date")),
    )
    streak_length = F.count("*").over(Window.partitionBy("job_name", "stay"))
    return (
        top_ranked.withColumn("stay", streak_id)
        .withColumn("stay_length", streak_length)
        .groupBy("job_name")
        .agg(
            F.count("*").alias("days_listed"),
            F.min("report_date").alias("first_listed"),
            F.max("report_date").alias("last_listed"),
            F.min("rank").cast("bigint").alias("best_rank"),
            F.max("stay_length").alias("longest_stay"),
        )
    )
