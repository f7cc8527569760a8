"""Column expressions for the run table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.vocabulary import FAILED, SUCCEEDED

# Order a job's runs by start time, with the run ID as the tiebreaker.
RUN_ORDER = ("started_on", "job_run_id")


def succeeded() -> Column:
    """Return whether the run's state is exactly SUCCEEDED."""
    return F.col("job_state") == SUCCEEDED


def failed() -> Column:
    """Return whether the run's state is exactly FAILED."""
    return F.col("job_state") == FAILED


def has_outcome() -> Column:
    """Return whether the run has a start time and either succeeded or failed."""
    return F.col("started_on").isNotNull() & F.col("job_state").isin(SUCCEEDED, FAILED)


def is_success_with_duration() -> Column:
    """Return whether the run succeeded and has a start time and a non-negative duration."""
    return (
        succeeded()
        & F.col("started_on").isNotNull()
        & (F.col("execution_time_seconds") >= 0)
    )


def has_active_period() -> Column:
    """Return whether the run's half-open active interval, ``[started_on, completed_on)``, is non-empty."""
    return F.col("completed_on") > F.col("started_on")


def usage_seconds() -> Column:
    """Return the metered DPU-seconds, falling back to duration times capacity. Null and negative results become 0."""
    usage = F.coalesce(
        "dpu_seconds", F.col("execution_time_seconds") * F.col("max_capacity")
    )
    return F.greatest(usage, F.lit(0))
