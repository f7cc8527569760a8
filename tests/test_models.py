"""Tests for model accuracy on held-out runs, data leakage and edge-case input."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.functions.runs import has_outcome, failed
from runledger.models import predictions
from runledger.models.clusters import cluster_jobs
from runledger.models.forecast import (
    HALF_LIFE_DAYS,
    SAME_WEEKDAY_WEIGHT,
    forecast_capacity,
)
from runledger.models.templates import mine_error_templates
from runledger.models.track_record import with_history_features
from runledger.queries.dataset import WINDOW
from runledger.sources.tables import JOB_RUNS
from tests.support import NOON, collect_sorted, run, make_runs_df, utc


def as_pandas(df):
    return df.toArrow().to_pandas()


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log1p(predicted) - np.log1p(actual.astype(float))).mean()


def test_history_features_include_only_other_runs_completed_before_start(spark):
    minutes = {
        "first": (0, 10),
        "at_its_end": (10, 30),
        "backwards": (11, 5),
        "endless": (12, None),
        "last": (40, 41),
    }
    rows = [
        run(
            run_id,
            "a",
            "FAILED",
            NOON + timedelta(minutes=start),
            completed_on=end and NOON + timedelta(minutes=end),
        )
        for run_id, (start, end) in minutes.items()
    ]
    features = with_history_features(make_runs_df(spark, rows), failed())
    expected = {"first": 0, "at_its_end": 0, "backwards": 1, "endless": 2, "last": 3}
    assert dict(collect_sorted(features, "job_run_id", "past_runs")) == expected


@pytest.mark.parametrize("first_day", ["1950-01-01", "2026-01-24"])
def test_recency_weights_have_two_day_half_life_regardless_of_year_or_gap(
    spark, first_day
):
    days = {
        "a": (0, "FAILED"),
        "b": (2, "STOPPED"),
        "c": (4, "STOPPED"),
        "d": (40_000, "FAILED"),
        "e": (40_001, ""),
    }
    times = {
        run_id: utc(first_day) + timedelta(days=day)
        for run_id, (day, _) in days.items()
    }
    rows = [
        run(run_id, "a", state, times[run_id], completed_on=times[run_id])
        for run_id, (_, state) in days.items()
    ]
    means = dict(
        collect_sorted(
            with_history_features(make_runs_df(spark, rows), failed()),
            "job_run_id",
            "recent_mean",
        )
    )
    assert means == pytest.approx({"a": None, "b": 1, "c": 1 / 3, "d": 1 / 7, "e": 1})


def test_failure_risks_do_not_leak_future_outcomes(spark, awkward_dir, tmp_path):
    cutoff = utc("2024-01-30 07:00")
    runs = JOB_RUNS.load(spark, awkward_dir).filter(has_outcome())
    outcome_unknown = WINDOW.covers() & (
        F.col("completed_on").isNull() | (F.col("completed_on") >= cutoff)
    )
    flipped_state = F.when(failed(), "SUCCEEDED").otherwise("FAILED")
    flipped = runs.withColumn(
        "job_state",
        F.when(outcome_unknown, flipped_state).otherwise(F.col("job_state")),
    )

    def predict_risks(df, model_name):
        scored = predictions.predict_failure_risks(
            df, WINDOW.start, str(tmp_path / model_name)
        )
        started = scored.join(runs.filter(F.col("started_on") <= cutoff), "job_run_id")
        return dict(collect_sorted(started.select("job_run_id", "failure_risk")))

    original = predict_risks(runs, "original")
    assert original and all(0 <= risk <= 1 for risk in original.values())
    assert predict_risks(flipped, "flipped") == pytest.approx(original, abs=1e-6)


@pytest.mark.filterwarnings("ignore:No runs to learn from")
@pytest.mark.parametrize("history", [0, 1])
def test_models_predict_with_little_or_no_training_data(spark, tmp_path, history):
    starts = [NOON, *[utc("2024-01-02")] * history]
    rows = [
        run(str(start), "a", start=start, execution_time_seconds=Decimal(5))
        for start in starts
    ]
    [risk] = predictions.predict_failure_risks(
        make_runs_df(spark, rows), WINDOW.start, str(tmp_path / "risk")
    ).collect()
    [duration] = predictions.predict_durations(
        make_runs_df(spark, rows), WINDOW.start, str(tmp_path / "time")
    ).collect()
    assert 0 <= risk.failure_risk <= 1 and 0 <= duration.predicted_seconds < 10
    assert (tmp_path / "risk").exists() == (tmp_path / "time").exists() == bool(history)


def test_forecast_captures_weekly_seasonality_using_only_past_data(spark):
    daily_usage = {
        "2024-01-05": 50,
        "2024-01-12": 50,
        "2024-01-19": 50,
        "2024-01-25": 9000,
    }
    rows = [
        run(day, "weekly", start=utc(day), dpu_seconds=Decimal(usage))
        for day, usage in daily_usage.items()
    ]
    rows += [
        run("r1", "retired", start=utc("2023-01-01"), dpu_seconds=Decimal(7)),
        run("r2", "new"),
    ]
    forecast = collect_sorted(
        forecast_capacity(make_runs_df(spark, rows), date(2024, 1, 24))
    )
    assert [row[0] for row in forecast] == ["retired"] * 7 + ["weekly"] * 7
    assert [row[1:] for row in forecast if any(row[2:])] == [
        (date(2024, 1, 25), 9000, 0),
        (date(2024, 1, 26), 0, 50),
    ]


def test_forecast_equals_weighted_median_of_all_prior_days(spark):
    rng = np.random.default_rng(0)
    ages = np.arange(1, 400)
    usage_by_job = (
        rng.integers(1, 999, (12, len(ages)))
        * (rng.random((12, len(ages))) < 0.7)
        * (ages < 120)
    )
    rows = [
        run(
            f"{job}-{age}",
            f"{job:02}",
            start=utc("2024-01-24") - timedelta(days=int(age)),
            dpu_seconds=Decimal(usage),
        )
        for job, daily_usage in enumerate(usage_by_job.tolist())
        for age, usage in zip(ages, daily_usage)
        if usage
    ]
    expected = []
    for daily_usage in usage_by_job:
        for day_offset in range(7):
            weights = 0.5 ** (ages / HALF_LIFE_DAYS) * np.where(
                (day_offset + ages) % 7, 1, SAME_WEEKDAY_WEIGHT
            )
            expected.append(
                np.quantile(daily_usage, 0.5, weights=weights, method="inverted_cdf")
            )
    assert [
        row[3]
        for row in collect_sorted(
            forecast_capacity(make_runs_df(spark, rows), date(2024, 1, 24))
        )
    ] == expected


def test_jobs_with_identical_features_share_cluster_with_fewer_jobs_than_clusters(
    spark,
):
    durations = {"r1": ("a", -4), "r2": ("b", -9), "r3": ("c", 1), "r4": ("c", 2)}
    rows = [
        run(run_id, job, execution_time_seconds=Decimal(value))
        for run_id, (job, value) in durations.items()
    ]
    a, b, c = collect_sorted(cluster_jobs(make_runs_df(spark, rows)))
    assert a[1:] == b[1:] and a[1:4] == (0, 0, 0) and a[4] != c[4]
    assert c[1:4] == pytest.approx((np.log(2), 0, np.log1p(1.5)))


def test_templates_use_placeholders_only_for_variable_tokens(spark):
    # Synthetic error messages.
    cases = {
        None: "",
        " \r\n": "",
        "Disk is full": "Disk is full",
        "Queue is full": "Queue is full",
        "?!": "?!",
    }
    for i, (table, column) in enumerate(
        [("orders", "total"), ("käufe", "preis"), ("users", "e_mail")]
    ):
        cases[f'No column "{column}" in {table} at row {i}'] = (
            'No column "<name>" in <name> at row <num>'
        )
        cases[f" Cannot  open store://lake/{table}/part-{i} "] = "Cannot open <path>"
        frames = "".join(
            f"\n  in step {table}, line {line}" for line in range(1 + 700 * i)
        )
        cases[f"Exit 0x1F{frames}\nGiving up"] = (
            "Exit <num>\nin step <name>, line <num>\nGiving up"
        )
    rows = [
        run(f"r{i:02}", "a", "FAILED", error_message=message)
        for i, message in enumerate(cases)
    ]

    result = mine_error_templates(
        make_runs_df(spark, [*rows, run("fine", "a", error_message="warning")])
    )
    templates = list(cases.values())
    expected = [
        (f"r{i:02}", template, templates.count(template))
        for i, template in enumerate(templates)
    ]
    assert collect_sorted(result, "job_run_id", "template", "template_runs") == expected


def test_error_has_same_headline_with_or_without_stack_trace(spark):
    errors = ["Exit 1", "Exit 2\n  at line 7", "Disk is full"]
    rows = [
        run(f"r{i}", "a", "FAILED", error_message=error)
        for i, error in enumerate(errors)
    ]
    actual = collect_sorted(
        mine_error_templates(make_runs_df(spark, rows)),
        "headline",
        "headline_runs",
        "template_runs",
    )
    assert actual == [
        ("Disk is full", 1, 1),
        ("Exit <num>", 2, 1),
        ("Exit <num>", 2, 1),
    ]
