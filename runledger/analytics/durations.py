"""Run duration statistics beyond the report's mean: percentiles, outliers, trends and change points."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.numbers import floor_div
from runledger.functions.runs import RUN_ORDER, is_success_with_duration
from runledger.functions.times import DAY, timestamp_lit
from runledger.operators import ordered, quantiles
from runledger.operators.groups import GroupStrategy, apply_per_group

DURATION = "execution_time_seconds"
_BASELINES_PER_BLOCK = 100


def duration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute each job's exact duration percentiles using the nearest-rank method, without interpolation."""
    percentiles = {
        "min_seconds": 0,
        "p50": 50,
        "p90": 90,
        "p99": 99,
        "max_seconds": 100,
    }

    def compute_percentiles(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return quantiles.build_distribution(df, strategy, F.col(DURATION)).agg(
            quantiles.size().alias("timed_runs"),
            *[
                quantiles.nearest_rank(percentile).alias(name)
                for name, percentile in percentiles.items()
            ],
        )

    return apply_per_group(
        runs.select("job_name", DURATION), ["job_name"], compute_percentiles
    )


def duration_outliers(
    runs: DataFrame, threshold: int = 6, min_runs: int = 10
) -> DataFrame:
    """Find successful runs more than ``threshold`` median absolute deviations from their job's median duration."""
    deviation = F.col(DURATION) - F.col("median")
    mad = F.col("mad")

    def add_median_and_mad(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        durations = quantiles.build_distribution(df, strategy, F.col(DURATION))
        medians = durations.agg(
            quantiles.median().alias("median"), quantiles.size().alias("runs")
        )
        runs_with_median = strategy.attach(
            df, medians.filter(F.col("runs") >= min_runs)
        )
        abs_deviations = quantiles.build_distribution(
            runs_with_median,
            replace(strategy, keys=["job_name", "median"]),
            F.abs(deviation),
        )
        return strategy.attach(df, abs_deviations.agg(quantiles.median().alias("mad")))

    successful_runs = runs.filter(is_success_with_duration()).select(
        "job_run_id", "job_name", DURATION
    )
    runs_with_stats = apply_per_group(successful_runs, ["job_name"], add_median_and_mad)
    return runs_with_stats.filter(
        (mad > 0) & (F.abs(deviation) > mad * threshold)
    ).select(
        *successful_runs.columns,
        F.col("median").cast("double").alias("median_seconds"),
        mad.cast("double").alias("mad_seconds"),
        (deviation.cast("double") / mad.cast("double")).alias("score"),
    )


def slow_run_alerts(
    runs: DataFrame,
    factor: int = 2,
    baseline_runs: int = 20,
    min_baseline_runs: int = 5,
) -> DataFrame:
    """Find successful runs that took more than ``factor`` times the mean of the previous ``baseline_runs`` runs.

    Each job's runs are numbered and partitioned into fixed-size blocks. The runs just before each
    block are replicated into it, so the moving average can be computed within the block.
    """
    successful_runs = runs.filter(is_success_with_duration()).select(
        "job_run_id", "job_name", "started_on", DURATION
    )
    numbered = ordered.scan(
        successful_runs, ["job_name"], RUN_ORDER, number=ordered.position()
    )
    block_size = _BASELINES_PER_BLOCK * baseline_runs
    primary_block = floor_div(F.col("number"), block_size)
    blocks = F.sequence(
        primary_block, floor_div(F.col("number") + baseline_runs, block_size)
    )

    baseline_window = (
        Window.partitionBy("job_name", "block")
        .orderBy("number")
        .rowsBetween(-baseline_runs, -1)
    )
    runs_with_baseline = numbered.withColumn("block", F.explode(blocks)).withColumn(
        "total", F.sum(DURATION).over(baseline_window)
    )

    count = F.least(F.col("number") - 1, F.lit(baseline_runs))
    total = F.col("total")
    is_slow = (
        (count >= min_baseline_runs)
        & (total > 0)
        & (F.col(DURATION) * count > total * factor)
    )
    mean = total.cast("double") / count
    return runs_with_baseline.filter(
        (F.col("block") == primary_block) & is_slow
    ).select(
        *successful_runs.columns,
        count.alias("baseline_runs"),
        mean.alias("baseline_seconds"),
        (F.col(DURATION) / mean).alias("slowdown"),
    )


def duration_trends(runs: DataFrame, as_of: datetime, min_runs: int = 5) -> DataFrame:
    """Fit a least-squares line to each job's successful durations and return its daily slope and value at ``as_of``."""
    days = (F.unix_micros("started_on") - F.unix_micros(timestamp_lit(as_of))) / DAY
    seconds = F.col(DURATION).cast("double")
    has_variance = F.min(DURATION) < F.max(DURATION)
    covariance = F.covar_pop(days, seconds)
    slope = F.when(has_variance, F.try_divide(covariance, F.var_pop(days))).otherwise(
        0.0
    )
    r_squared = F.when(
        has_variance,
        F.try_divide(covariance * covariance, F.var_pop(days) * F.var_pop(seconds)),
    )
    can_fit = (F.count("*") >= min_runs) & (F.min("started_on") < F.max("started_on"))
    return (
        runs.filter(is_success_with_duration())
        .groupBy("job_name")
        .agg(
            F.count("*").alias("fitted_runs"),
            slope.alias("seconds_per_day"),
            (F.avg(seconds) - slope * F.avg(days)).alias("seconds_now"),
            r_squared.alias("r_squared"),
            can_fit.alias("can_fit"),
        )
        .filter("can_fit")
        .drop("can_fit")
    )


def duration_change_points(
    runs: DataFrame, min_runs: int = 20, min_segment_runs: int = 5
) -> DataFrame:
    """Find the strongest change point in each job's successful run durations.

    The best split minimizes the squared error of the log durations. This is equivalent to maximizing
    the between-segment variance, which is computed for all candidate splits at once from running sums.
    """
    log_duration = F.log1p(DURATION)
    splits = ordered.scan(
        runs.filter(is_success_with_duration()),
        ["job_name"],
        RUN_ORDER,
        runs_before=ordered.running_sum(F.lit(1), inclusive=False),
        logs_before=ordered.running_sum(log_duration, inclusive=False),
        seconds_before=ordered.running_sum(DURATION, inclusive=False),
        fitted_runs=ordered.group_sum(F.lit(1)),
        all_logs=ordered.group_sum(log_duration),
        all_seconds=ordered.group_sum(DURATION),
    )
    n_before = F.col("runs_before")
    n_after = F.col("fitted_runs") - F.col("runs_before")
    mean_shift = (
        F.col("logs_before") / n_before
        - (F.col("all_logs") - F.col("logs_before")) / n_after
    )
    change_point = F.struct(
        "fitted_runs",
        F.col("job_run_id").alias("change_run_id"),
        F.col("started_on").alias("changed_at"),
        (F.col("seconds_before").cast("double") / n_before).alias("mean_before"),
        (
            (F.col("all_seconds") - F.col("seconds_before")).cast("double") / n_after
        ).alias("mean_after"),
    )
    valid_splits = splits.filter(
        (F.col("fitted_runs") >= min_runs)
        & (F.least(n_before, n_after) >= min_segment_runs)
    )
    best_split = F.max_by(
        change_point, F.struct(mean_shift * mean_shift * n_before * n_after, -n_before)
    )
    return (
        valid_splits.groupBy("job_name")
        .agg(best_split.alias("change"))
        .select("job_name", "change.*")
    )
