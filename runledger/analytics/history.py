"""Run history that the upsert overwrites, reconstructed from the run records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.times import next_report_date
from runledger.operators import ordered
from runledger.operators.groups import GroupStrategy, apply_per_group
from runledger.operators.mapping import RUN_ID
from runledger.operators.metrics import outcome_counts
from runledger.vocabulary import WINDOW_DAYS


def run_state_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each run. A change of job name or state starts a new version."""
    tracked_fields = F.struct("job_name", "job_state")

    def get_version_start_records(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        numbered = strategy.scan(
            df.distinct(),
            ["record_id"],
            record_no=ordered.position(),
            run_records=ordered.group_sum(F.lit(1)),
            before=ordered.previous(tracked_fields),
        )
        return strategy.scan(
            numbered.filter(~tracked_fields.eqNullSafe(F.col("before"))).drop("before"),
            ["record_id"],
            version_no=ordered.position(),
            successor=ordered.following(F.struct("record_no", "observed_at")),
        )

    valid_records = records.dropna(subset=[RUN_ID]).select(
        RUN_ID, "record_id", "observed_at", "job_name", "job_state"
    )
    versions = apply_per_group(valid_records, [RUN_ID], get_version_start_records)
    end_record_no = F.coalesce("successor.record_no", F.col("run_records") + 1)
    return versions.select(
        RUN_ID,
        "version_no",
        "job_name",
        "job_state",
        F.col("observed_at").alias("valid_from"),
        F.col("successor.observed_at").alias("valid_to"),
        (end_record_no - F.col("record_no")).alias("record_count"),
    )


def reports_as_known(
    records: DataFrame,
    first_date: date,
    last_date: date,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute point-in-time counts for each daily report, and how many of its runs have since changed state.

    Records are first reduced to one per run and report date on which they became visible, so each
    window partition has at most one row per report date, regardless of the run's record count.
    """
    just_before_observed = F.timestamp_micros(F.unix_micros("observed_at") - 1)
    known_from = F.least(
        F.greatest(next_report_date(just_before_observed), F.lit(first_date)),
        F.date_add(F.lit(last_date), 1),
    )
    record = F.struct("record_id", "job_name", "job_state", "started_on")
    daily_groups = records.filter(F.col(RUN_ID).isNotNull()).groupBy(
        RUN_ID, known_from.alias("known_from")
    )

    run_window = Window.partitionBy(RUN_ID).orderBy("known_from")
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = daily_groups.agg(F.max(record).alias("record")).select(
        "known_from",
        F.date_sub(F.lead("known_from").over(run_window), 1).alias("known_until"),
        F.max("record").over(run_window).alias("known"),
        F.max("record").over(unbounded_window)["job_state"].alias("final_state"),
    )
    periods = periods.select("*", "known.*").dropna(subset=["job_name", "started_on"])

    last_included_date = F.date_add(next_report_date("started_on"), window_days - 1)
    end_date = F.least("known_until", last_included_date, F.lit(last_date))
    report_dates = F.when(
        F.col("known_from") <= end_date, F.sequence("known_from", end_date)
    )
    is_restated = ~F.col("job_state").eqNullSafe(F.col("final_state"))
    return (
        periods.withColumn("report_date", F.explode(report_dates))
        .groupBy("report_date", "job_name")
        .agg(*outcome_counts(), F.count_if(is_restated).alias("restated_runs"))
    )
