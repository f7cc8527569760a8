"""Per-job metrics over a trailing window, and job rankings."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.numbers import rounded_mean
from runledger.functions.runs import RUN_ORDER, failed, succeeded
from runledger.functions.times import as_utc, timestamp_lit, next_report_date
from runledger.operators import ordered
from runledger.operators.joins import broadcast_if_small, join_lookup
from runledger.sources.scratch import materialize
from runledger.vocabulary import TOP_JOBS, WINDOW_DAYS

COUNT_COLUMNS = ("total_runs", "success_count", "failure_count")
# Report columns, in output order.
REPORT_COLUMNS = (
    "job_name",
    "total_runs",
    "success_count",
    "failure_count",
    "last_run_state",
    "last_run_time",
    "avg_execution_time_seconds",
    "last_error_message",
)
REPORT_SCHEMA = """job_name STRING, total_runs BIGINT, success_count BIGINT, failure_count BIGINT,
                   last_run_state STRING, last_run_time TIMESTAMP, avg_execution_time_seconds DECIMAL(12,2),
                   last_error_message STRING"""


@dataclass(frozen=True)
class ReportWindow:
    """A report's lookback window, covering runs started at most ``days`` * 24 hours before ``as_of``.

    There is no upper bound, so future start times are included. Runs with a null start time are excluded.
    """

    as_of: datetime
    days: int = WINDOW_DAYS

    @property
    def start(self) -> datetime:
        """The inclusive lower bound of the window."""
        return as_utc(self.as_of) - timedelta(days=self.days)

    @property
    def report_date(self) -> date:
        """The UTC date under which the report is published."""
        return as_utc(self.as_of).date()

    def covers(self, column: str = "started_on") -> Column:
        """Return a predicate for whether ``column`` falls in the window. It never evaluates to null."""
        return F.col(column).isNotNull() & (F.col(column) >= timestamp_lit(self.start))


def filter_to_window(runs: DataFrame, window: ReportWindow) -> DataFrame:
    """Filter runs to the report window. The predicate is pushed down to the Parquet scan."""
    return runs.filter(window.covers())


def outcome_counts() -> list[Column]:
    """Return aggregates for :data:`COUNT_COLUMNS`. Runs that neither succeeded nor failed count only in the total."""
    return [
        F.count("*").alias("total_runs"),
        F.count_if(succeeded()).alias("success_count"),
        F.count_if(failed()).alias("failure_count"),
    ]


def duration_totals() -> list[Column]:
    """Return the sum and count aggregates used by :func:`mean_duration`. Both are additive across groups."""
    return [
        F.sum("execution_time_seconds").alias("duration_sum"),
        F.count("execution_time_seconds").alias("timed_runs"),
    ]


def mean_duration() -> Column:
    """Return the mean of the non-null durations, rounded to two decimal places."""
    return rounded_mean(F.col("duration_sum"), F.col("timed_runs")).alias(
        "avg_execution_time_seconds"
    )


def run_summary() -> Column:
    """Return a struct of a run's start time, id, state and error that sorts in run order."""
    return F.struct(*RUN_ORDER, "job_state", "error_message")


def last_run_columns() -> list[Column]:
    """Extract the state, start time and error from the :func:`run_summary` struct in ``last_run``."""
    return [
        F.col("last_run.job_state").alias("last_run_state"),
        F.col("last_run.started_on").alias("last_run_time"),
        F.col("last_run.error_message").alias("last_error_message"),
    ]


def aggregate_runs(runs: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute counts, duration totals and the latest run per group, in one scan and one pre-aggregated shuffle."""
    return runs.groupBy(*keys).agg(
        *outcome_counts(), *duration_totals(), F.max(run_summary()).alias("last_run")
    )


def merge_aggregates(partial_aggregates: DataFrame, *keys: str) -> DataFrame:
    """Merge partial :func:`aggregate_runs` results into one row per group."""
    sums = [
        F.sum(column).alias(column)
        for column in (*COUNT_COLUMNS, "duration_sum", "timed_runs")
    ]
    return partial_aggregates.groupBy(*keys).agg(
        *sums, F.max("last_run").alias("last_run")
    )


def aggregate_rolling_windows(runs: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute :func:`aggregate_runs` per job and ``report_date``, over the ``days`` before each report.

    Runs are pre-aggregated by day, leaving few enough rows to materialize and repartition by job. The
    exploded rows are therefore never shuffled, and the result is cheap to reuse.
    """
    daily = aggregate_runs(
        runs.filter(F.col("started_on").isNotNull()),
        "job_name",
        next_report_date("started_on").alias("day"),
    )
    return merge_aggregates(
        explode_report_dates(materialize(daily).repartition("job_name"), days),
        "report_date",
        "job_name",
    )


def explode_report_dates(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Explode each row into one row per ``report_date`` whose window covers it, starting at ``day``."""
    return daily.withColumn(
        "report_date",
        F.explode(F.array(*[F.date_add("day", offset) for offset in range(days)])),
    )


def summarize_jobs(runs: DataFrame) -> DataFrame:
    """Compute the report columns for each job. The error message comes from the latest run, even if null."""
    return _select_report_columns(aggregate_runs(runs, "job_name"))


def rank_order() -> list[Column]:
    """Return ascending sort expressions that order jobs by most failures, then most runs, then name."""
    return [-F.col("failure_count"), -F.col("total_runs"), F.col("job_name")]


def rank_jobs(metrics: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``job_rank`` within each group, without moving a whole group into a single task."""
    ranked = ordered.with_row_number(metrics, [*group_keys, *rank_order()], "job_rank")
    if not group_keys:
        return ranked
    offsets = ranked.groupBy(*group_keys).agg((F.min("job_rank") - 1).alias("_offset"))
    ranked = ranked.join(broadcast_if_small(offsets), list(group_keys))
    return ranked.withColumn("job_rank", F.col("job_rank") - F.col("_offset")).drop(
        "_offset"
    )


def job_metrics(runs: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute the report columns and ``job_rank`` for each job with runs in the window."""
    return rank_jobs(summarize_jobs(filter_to_window(runs, window)))


def rolling_metrics(runs: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute ranked metrics for all report dates. Each window ends at that date's scheduled report time."""
    # The passes that compute rank offsets read only the counts. Full rows are built and shuffled just once.
    metrics = _select_report_columns(
        aggregate_rolling_windows(runs, days), "report_date"
    )
    return ordered.scan(
        metrics, ["report_date"], rank_order(), job_rank=ordered.position()
    )


def take_top_n(
    df: DataFrame,
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
    ascending: bool = True,
) -> DataFrame:
    """Return the top ``n`` rows, numbered in ``rank_column``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by, ascending=ascending).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*order_by, F.struct(*df.columns).alias("row"))),
        ascending,
    )
    numbered = top_rows.agg(sorted_rows["row"].alias("rows")).select(
        F.posexplode("rows").alias("index", "row")
    )
    return numbered.select(
        (F.col("index") + 1).cast("bigint").alias(rank_column), "row.*"
    )


def top_failed_jobs(metrics: DataFrame, n: int = TOP_JOBS) -> DataFrame:
    """Return the ``n`` top-ranked jobs. If fewer than ``n`` failed, jobs without failures are included."""
    job_summaries = metrics.select("job_name", *COUNT_COLUMNS, "last_run_state")
    return take_top_n(job_summaries, rank_order(), n, "job_rank")


def get_recently_recorded_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently written runs, as a quick ingest freshness check."""
    recorded_at = F.col("recorded_at")
    # Computing the threshold reads one column and lets the full-row scan skip nearly every file.
    threshold = (
        runs.select(recorded_at)
        .orderBy(recorded_at.desc())
        .limit(n)
        .agg(F.min(recorded_at))
        .scalar()
    )
    recent_runs = runs.filter(recorded_at >= threshold)
    return take_top_n(
        recent_runs,
        [recorded_at, F.col("job_run_id")],
        n,
        "recency_rank",
        ascending=False,
    )


def latest_run_per_job(runs: DataFrame) -> DataFrame:
    """Return the state, start time and error of each job's most recently started run."""
    return aggregate_runs(runs, "job_name").select("job_name", *last_run_columns())


def attach_latest_run(runs: DataFrame) -> DataFrame:
    """Enrich each run with the state, start time and error of its job's latest run."""
    return join_lookup(runs, latest_run_per_job(runs), ["job_name"])


def last_failure_per_job(runs: DataFrame) -> DataFrame:
    """Return each job's latest failure, flagged as ``superseded`` if the report shows a later run instead."""
    jobs = runs.groupBy("job_name").agg(
        F.max(F.struct(*RUN_ORDER)).alias("last_run"),
        F.max(F.when(failed(), run_summary())).alias("failure"),
    )
    return jobs.select(
        "job_name",
        F.col("failure.job_run_id").alias("failed_run_id"),
        F.col("failure.started_on").alias("failed_at"),
        F.col("failure.error_message").alias("last_error_message"),
        F.coalesce(
            F.col("failure.job_run_id") != F.col("last_run.job_run_id"), F.lit(False)
        ).alias("superseded"),
    )


def _select_report_columns(aggregates: DataFrame, *leading_columns: str) -> DataFrame:
    return aggregates.select("*", mean_duration(), *last_run_columns()).select(
        *leading_columns, *REPORT_COLUMNS
    )
