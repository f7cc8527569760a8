"""Point-in-time job history features as of each run's start. The run's own outcome is excluded to avoid leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.times import DAY, periods_since_epoch, seconds_between
from runledger.operators import ordered
from runledger.sources.scratch import materialize

HALF_LIFE_DAYS = 2
# Recency weights would overflow a double, so they reset every era, a period of this many half-lives.
_ERA_LENGTH = 512
# After this many half-lives, an outcome's weight is too small to affect a double-precision sum.
_ERA_OVERLAP = 128


def with_history_features(runs: DataFrame, outcome: Column) -> DataFrame:
    """Add statistics of the numeric ``outcome`` over the job's other ``runs`` that ended before each run started.

    Adds ``past_runs``, ``past_sum``, the recency-weighted ``recent_mean``, ``last_outcome``, and
    ``idle_seconds`` since that outcome. The last three are null if there is no such run.
    """
    # Clamp the end time to the start time so a run with inverted timestamps cannot leak its own outcome.
    end_time = F.when(
        F.col("completed_on").isNotNull(), F.greatest("completed_on", "started_on")
    ).alias("at")
    end_events = runs.select(
        "job_name", "job_run_id", end_time, outcome.cast("double").alias("outcome")
    )
    end_events = materialize(
        _with_recent_mean(end_events.dropna(subset=["at", "outcome"]))
    )
    start_events = runs.withColumn("at", F.col("started_on")).dropna(subset=["at"])

    is_end_event = F.col("outcome").isNotNull()
    history = ordered.scan(
        start_events.unionByName(end_events, allowMissingColumns=True),
        ["job_name"],
        ["at", is_end_event, "job_run_id"],
        past_runs=ordered.running_sum(is_end_event.cast("int")),
        past_sum=ordered.running_sum("outcome"),
        last=ordered.running_max(
            F.when(is_end_event, F.struct("at", "outcome", "job_run_id", "recent_mean"))
        ),
    )
    return history.filter(~is_end_event).select(
        *runs.columns,
        "past_runs",
        "past_sum",
        "last.recent_mean",
        F.col("last.outcome").alias("last_outcome"),
        seconds_between("last.at", "at").alias("idle_seconds"),
    )


def _with_recent_mean(end_events: DataFrame) -> DataFrame:
    """Add each job's exponentially weighted mean outcome. Outcomes late in an era carry over into the next."""
    half_life = HALF_LIFE_DAYS * DAY
    event_era = periods_since_epoch("at", _ERA_LENGTH * half_life)
    half_lives = F.unix_micros("at") / half_life - F.col("era") * _ERA_LENGTH
    events_by_era = end_events.withColumn(
        "era", F.explode(F.array(event_era, event_era + 1))
    ).filter(half_lives > -_ERA_OVERLAP)
    running_totals = ordered.scan(
        events_by_era.withColumn("weight", F.pow(2.0, half_lives)),
        ["job_name", "era"],
        ["at", "outcome", "job_run_id"],
        weights=ordered.running_sum("weight"),
        weighted_sum=ordered.running_sum(F.col("weight") * F.col("outcome")),
    )
    recent_mean = (F.col("weighted_sum") / F.col("weights")).alias("recent_mean")
    return running_totals.filter(F.col("era") == event_era).select(
        *end_events.columns, recent_mean
    )
