"""Predict a run's failure risk and duration at its start time.

Both models are trained on runs started before a cutoff, saved, and reloaded to score the remaining
runs. Jobs are represented by their history features rather than their identity, so model size is
independent of the number of jobs and unseen jobs can be scored.
"""

import warnings
from datetime import datetime
from math import tau

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.runs import has_outcome, failed, is_success_with_duration
from runledger.functions.times import DAY, MINUTE, timestamp_lit, periods_since_epoch
from runledger.models.track_record import with_history_features
from runledger.operators.joins import broadcast_if_small
from runledger.sources.scratch import materialize

_FEATURES_COLUMN = "inputs"
# Failures across all jobs in the last 30 minutes may indicate a shared outage.
_SLOT_DURATION = 5 * MINUTE
_RECENT_SLOTS = 6


def build_failure_features(runs: DataFrame) -> DataFrame:
    """Build the features and failure ``label`` for runs that succeeded or failed."""
    eligible_runs = runs.filter(has_outcome()).select(
        "job_run_id", "job_name", "job_state", "started_on", "completed_on"
    )
    enriched = with_history_features(eligible_runs, failed()).withColumn(
        "slot", periods_since_epoch("started_on", _SLOT_DURATION)
    )
    enriched = enriched.join(
        broadcast_if_small(materialize(_global_failure_rates(eligible_runs))),
        "slot",
        "left",
    )

    past_failures = F.col("past_sum")
    log_idle_seconds = F.log1p("idle_seconds")
    features = {
        # Smoothing gives a job with no history prior failure odds of 1:6.
        "log_odds": F.log(
            (past_failures + 0.5) / (F.col("past_runs") - past_failures + 3)
        ),
        "experience": F.log1p("past_runs"),
        "recent_share": F.col("recent_mean"),
        "last_failed": F.col("last_outcome"),
        "idle": log_idle_seconds,
        "idle_after_failure": log_idle_seconds * F.col("last_outcome"),
        "fleet_share": F.col("fleet_share"),
        "fleet_share_squared": F.col("fleet_share") ** 2,
    }
    return _build_examples(enriched, features, failed().cast("double"))


def build_duration_features(runs: DataFrame) -> DataFrame:
    """Build the features and log-duration ``label`` for successful runs that have a duration."""
    duration_col = "execution_time_seconds"
    eligible_runs = runs.filter(is_success_with_duration())
    eligible_runs = eligible_runs.select(
        "job_run_id",
        "job_name",
        "started_on",
        "completed_on",
        duration_col,
        "max_capacity",
    )
    is_first_run = (F.col("past_runs") == 0).cast("double")
    log_capacity = F.log1p(F.greatest("max_capacity", F.lit(0)))
    features = {
        "past_mean": F.try_divide("past_sum", "past_runs"),
        "recent_mean": F.col("recent_mean"),
        "last": F.col("last_outcome"),
        "is_first": is_first_run,
        "capacity": log_capacity,
        "capacity_if_first": log_capacity * is_first_run,
    }
    return _build_examples(
        with_history_features(eligible_runs, F.log1p(duration_col)),
        features,
        F.log1p(duration_col),
        duration_col,
    )


def predict_failure_risks(
    runs: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train and save a logistic regression model, then score the runs started at or after ``cutoff``.

    ``model_path`` must not already exist. With no training data, no model is saved and every risk is 0.5.
    """
    examples = materialize(build_failure_features(runs))
    holdout = examples.filter(F.col("started_on") >= timestamp_lit(cutoff))
    risk = F.lit(0.5)
    if train(
        LogisticRegression(family="binomial", regParam=1e-3, maxIter=25),
        examples,
        cutoff,
        model_path,
    ):
        holdout = score(holdout, model_path)
        risk = vector_to_array(F.col("probability"))[1]
    outcome = F.col("label").cast("boolean").alias("failed")
    return holdout.select("job_run_id", "job_name", outcome, risk.alias("failure_risk"))


def predict_durations(runs: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train and save a log-linear model, then score the runs started at or after ``cutoff``.

    ``model_path`` must not already exist. With no training data, no model is saved and every prediction is 0.
    """
    examples = materialize(build_duration_features(runs))
    holdout = examples.filter(F.col("started_on") >= timestamp_lit(cutoff))
    seconds = F.lit(0.0)
    if train(
        LinearRegression(solver="normal", regParam=1e-4), examples, cutoff, model_path
    ):
        holdout = score(holdout, model_path)
        seconds = F.greatest(F.expm1("prediction"), seconds)
    return holdout.select(
        "job_run_id",
        "job_name",
        "execution_time_seconds",
        seconds.alias("predicted_seconds"),
    )


def train(
    estimator: Estimator, examples: DataFrame, cutoff: datetime, model_path: str
) -> bool:
    """Fit ``estimator`` on examples started before ``cutoff`` and save the model. Return False if there are none."""
    training_set = examples.filter(F.col("started_on") < timestamp_lit(cutoff)).select(
        "label", f"{_FEATURES_COLUMN}.*"
    )
    if training_set.isEmpty():
        warnings.warn(
            f"No runs to learn from before {cutoff}: all predictions will be equal.",
            stacklevel=2,
        )
        return False
    assembler = VectorAssembler(
        inputCols=training_set.columns[1:], outputCol="features"
    )
    Pipeline(stages=[assembler, estimator]).fit(training_set).save(model_path)
    return True


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Score ``examples`` with the model saved at ``model_path``."""
    return PipelineModel.load(model_path).transform(
        examples.select("*", f"{_FEATURES_COLUMN}.*")
    )


def _build_examples(
    runs: DataFrame, features: dict[str, Column], label: Column, *passthrough_cols: str
) -> DataFrame:
    time_of_day = F.pmod(F.unix_micros("started_on"), DAY) * (tau / DAY)
    features = features | {
        "day_sine": F.sin(time_of_day),
        "day_cosine": F.cos(time_of_day),
    }
    feature_struct = F.struct(
        *[F.zeroifnull(value).alias(name) for name, value in features.items()]
    )
    return runs.select(
        "job_run_id",
        "job_name",
        "started_on",
        *passthrough_cols,
        feature_struct.alias(_FEATURES_COLUMN),
        label.alias("label"),
    )


def _global_failure_rates(runs: DataFrame) -> DataFrame:
    """Compute, for each time ``slot``, the smoothed failure rate of all runs that ended shortly before it."""
    completed_runs = runs.filter(F.col("completed_on").isNotNull())
    slot_counts = completed_runs.groupBy(
        periods_since_epoch(
            F.greatest("completed_on", "started_on"), _SLOT_DURATION
        ).alias("ended_in")
    ).agg(F.count("*").alias("runs"), F.count_if(failed()).alias("failures"))
    following_slots = F.explode(
        F.sequence(F.col("ended_in") + 1, F.col("ended_in") + _RECENT_SLOTS)
    )
    failure_rate = F.sum("failures") / (F.sum("runs") + 2)
    return (
        slot_counts.withColumn("slot", following_slots)
        .groupBy("slot")
        .agg(failure_rate.alias("fleet_share"))
    )
