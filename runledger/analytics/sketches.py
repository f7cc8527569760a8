"""Approximate metrics across all jobs, using mergeable sketches built in a single pass with minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.runs import failed
from runledger.functions.text import is_non_empty
from runledger.functions.times import next_report_date
from runledger.operators.events import filter_accepted_events
from runledger.operators.metrics import explode_report_dates
from runledger.sources.scratch import materialize
from runledger.vocabulary import WINDOW_DAYS

# KLL size for a rank error of about 0.07%, and HyperLogLog size for a standard error of about 0.6%.
_KLL_K = 4096
_HLL_LG_CONFIG_K = 15
_TRACKED_ITEMS_PER_CANDIDATE = 6
_MERGE_GROUPS = 512


def approx_duration_quantiles(
    runs: DataFrame, percentiles: Sequence[int] = (50, 90, 99), days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate duration quantiles across all jobs per report date. Values are observed durations, not interpolated."""
    centiseconds = (F.col("execution_time_seconds") * 100).cast("bigint")
    daily_sketches = (
        runs.dropna(subset=["started_on", "execution_time_seconds"])
        .groupBy(next_report_date("started_on").alias("day"))
        .agg(
            F.kll_sketch_agg_bigint(centiseconds, _KLL_K).alias("sketch"),
            F.count("*").alias("timed_runs"),
        )
    )
    windows = explode_report_dates(daily_sketches, days).groupBy("report_date")
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_K)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    windows = windows.agg(
        F.sum("timed_runs").alias("timed_runs"), quantiles.alias("values")
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
        "quantile_percent", "hundredths"
    )
    seconds = (
        (F.col("hundredths").cast("decimal(14,0)") / 100)
        .cast("decimal(12,2)")
        .alias("quantile_seconds")
    )
    return windows.select("*", pairs).select(
        "report_date", "quantile_percent", "timed_runs", seconds
    )


def daily_event_summaries(events: DataFrame) -> DataFrame:
    """Return one bounded-size row per report ``day``, with a delivery count and HLL sketches of jobs and runs."""
    return (
        filter_accepted_events(events)
        .groupBy(next_report_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("job_name", _HLL_LG_CONFIG_K).alias("jobs"),
            F.hll_sketch_agg("job_run_id", _HLL_LG_CONFIG_K).alias("runs"),
        )
    )


def rolling_distinct(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Roll daily summaries up into delivery counts and approximate distinct job and run counts per report date."""

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column)).alias(
            f"distinct_{sketch_column}"
        )

    windows = explode_report_dates(summaries, days).groupBy("report_date")
    return windows.agg(
        F.sum("deliveries").alias("deliveries"),
        estimate_distinct("jobs"),
        estimate_distinct("runs"),
    )


def frequent_errors(runs: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find the full error messages that occur in more than ``1 / inverse_support`` of the failures with a message.

    A top-k sketch selects heavy-hitter candidates, and only those are counted. This avoids shuffling
    the long tail of one-off messages.
    """
    failed_runs = runs.filter(failed() & is_non_empty(F.col("error_message")))
    hashed = failed_runs.select(
        "error_message", F.xxhash64("error_message").alias("item")
    )
    num_candidates = 2 * inverse_support
    max_items_tracked = F.lit(_TRACKED_ITEMS_PER_CANDIDATE * num_candidates)
    # Merge the per-partition sketches in groups first to bound the number that the final task receives.
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("item"), max_items_tracked
    ).alias("sketch")
    groups = hashed.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("failures"), sketch
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(num_candidates)
    ).alias("top")
    summary = materialize(
        groups.groupBy(F.lit("all")).agg(F.sum("failures").alias("all_failures"), top_k)
    )

    candidates = hashed.join(
        F.broadcast(summary.select("all_failures", F.inline("top"))), "item"
    )
    candidate_counts = candidates.groupBy("error_message").agg(
        F.count("*").alias("estimated_count"),
        F.max("all_failures").alias("all_failures"),
    )
    return candidate_counts.filter(
        F.col("estimated_count") * inverse_support > F.col("all_failures")
    )
