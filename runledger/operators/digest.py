"""Build the report digest: overall metrics, labels, and the jobs with the most failures."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import floor_div, format_percentage, percentage
from runledger.functions.times import DAY, periods_since_epoch, add_duration, utc_date
from runledger.operators.joins import broadcast_if_small, get_time_bounds
from runledger.operators.latest import latest_per_key
from runledger.operators.metrics import (
    COUNT_COLUMNS,
    outcome_counts,
    rank_order,
    top_failed_jobs,
)
from runledger.vocabulary import REPORT_FILE_PREFIX, TOP_JOBS, WINDOW_DAYS

_CSV_NAME_TEMPLATE = f"{REPORT_FILE_PREFIX}%s.csv"
_TITLE_TEMPLATE = "Job run report for %s"


def csv_name(report_date: date) -> str:
    """Return the report's CSV file name."""
    return _CSV_NAME_TEMPLATE % report_date.isoformat()


def report_labels(report_date: Column) -> list[Column]:
    """Return the ``csv_name`` and ``title`` columns for a report date."""
    iso_date = report_date.cast("string")
    return [
        F.format_string(_CSV_NAME_TEMPLATE, iso_date).alias("csv_name"),
        F.format_string(_TITLE_TEMPLATE, iso_date).alias("title"),
    ]


def overall_summary(metrics: DataFrame) -> DataFrame:
    """Aggregate all job metrics into one row, with zeros for empty input. The success rate is weighted by run count."""
    totals = metrics.agg(
        F.zeroifnull(F.sum("total_runs")).alias("all_runs"),
        F.zeroifnull(F.sum("success_count")).alias("all_successes"),
        F.zeroifnull(F.sum("failure_count")).alias("all_failures"),
        F.count("*").alias("distinct_jobs"),
    )
    success_rate = percentage(F.col("all_successes"), F.col("all_runs"))
    return totals.withColumns(
        {
            "success_rate": success_rate,
            "success_rate_text": format_percentage(success_rate),
        }
    )


def build_report_digest(
    metrics: DataFrame, report_date: date, top_n: int = TOP_JOBS
) -> DataFrame:
    """Return the ``top_n`` jobs by failure count, with the overall metrics and report labels on every row."""
    summary = overall_summary(metrics).select(F.struct("*")).scalar()
    top_jobs = top_failed_jobs(metrics, top_n)
    return top_jobs.withColumn("summary", summary).select(
        F.lit(report_date).alias("report_date"),
        *top_jobs.columns,
        "summary.*",
        *report_labels(F.lit(report_date)),
    )


def firing_digests(
    runs: DataFrame, firings: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one digest per UTC date, for that date's latest trigger firing with runs in the preceding ``days``.

    A single scan, limited to the time range of the report windows, serves all firings. Runs are pre-aggregated
    into slices split at midnights and window boundaries, and only those aggregates are joined to later firings.
    """
    min_fired_at, max_fired_at = get_time_bounds(firings, "fired_at")
    started_on = F.col("started_on")
    fired_micros = F.unix_micros("fired_at")
    runs_in_range = runs.filter(
        (started_on >= add_duration(min_fired_at, timedelta(days=-days)))
        & (started_on < max_fired_at)
    )
    boundaries = firings.select(
        F.explode(F.array(fired_micros - days * DAY, fired_micros)).alias("edge")
    )
    boundaries = boundaries.groupBy(floor_div(F.col("edge"), DAY).alias("day")).agg(
        F.collect_set("edge").alias("edges")
    )
    runs_with_boundaries = runs_in_range.withColumn(
        "day", periods_since_epoch(started_on, DAY)
    ).join(broadcast_if_small(boundaries), "day", "left")
    prior_boundaries = F.filter(
        "edges", lambda boundary: boundary <= F.unix_micros(started_on)
    )
    slice_start = F.coalesce(F.array_max(prior_boundaries), F.col("day") * DAY).alias(
        "since"
    )
    slice_counts = runs_with_boundaries.groupBy("day", slice_start, "job_name").agg(
        *outcome_counts()
    )

    fired_day = periods_since_epoch("fired_at", DAY)
    window_days = firings.select(
        "fired_at", F.explode(F.sequence(fired_day - days, fired_day)).alias("day")
    ).distinct()
    window_slices = slice_counts.join(broadcast_if_small(window_days), "day").filter(
        (fired_micros - F.col("since")).between(1, days * DAY)
    )
    totals = [F.sum(column).alias(column) for column in COUNT_COLUMNS]
    job_metrics = window_slices.groupBy("fired_at", "job_name").agg(*totals)
    digests = job_metrics.groupBy(
        utc_date("fired_at").alias("report_date"), "fired_at"
    ).agg(
        *totals,
        percentage(F.sum("success_count"), F.sum("total_runs")).alias("success_rate"),
        F.count("*").alias("distinct_jobs"),
        F.min_by("job_name", F.struct(*rank_order())).alias("top_job"),
    )
    return latest_per_key(digests, ["report_date"], ["fired_at"])
