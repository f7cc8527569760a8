"""Tests for duration and capacity analytics on data volumes and edge cases the shared fixtures do not cover."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from runledger.analytics.capacity import hourly_capacity_load
from runledger.analytics.durations import duration_change_points, slow_run_alerts
from runledger.functions.runs import is_success_with_duration
from runledger.sources.scratch import materialize
from runledger.sources.tables import JOB_RUNS
from tests.support import NOON, collect_sorted, run, make_runs_df


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_change_points_minimize_split_cost(spark, request, tables):
    runs = JOB_RUNS.load(spark, request.getfixturevalue(tables))
    runs_by_job = defaultdict(list)
    columns = ("job_name", "started_on", "job_run_id", "execution_time_seconds")
    for job, *job_run in collect_sorted(
        runs.filter(is_success_with_duration()), *columns
    ):
        runs_by_job[job].append(job_run)

    actual = collect_sorted(duration_change_points(runs))
    assert [row[:2] for row in actual] == [
        (job, len(rows)) for job, rows in runs_by_job.items() if len(rows) >= 20
    ]
    for job, count, run_id, start, *means in actual:
        durations = np.array([float(duration) for *_, duration in runs_by_job[job]])
        log_durations = np.log1p(durations)
        costs = {
            i: log_durations[:i].var() * i + log_durations[i:].var() * (count - i)
            for i in range(5, count - 4)
        }
        split_index = [job_run[:2] for job_run in runs_by_job[job]].index(
            [start, run_id]
        )
        assert costs[split_index] == pytest.approx(min(costs.values()))
        assert means == pytest.approx(
            [durations[:split_index].mean(), durations[split_index:].mean()]
        )


def test_rolling_baselines_span_block_boundaries(spark):
    durations = Random(4).choices([1, 2, 3, 30], k=4500)
    rows = [
        run(f"r{i:04}", "hot", execution_time_seconds=Decimal(duration))
        for i, duration in enumerate(durations)
    ]
    baselines = {i: durations[max(i - 20, 0) : i] for i in range(5, len(durations))}
    expected = [
        (f"r{i:04}", len(baseline), sum(baseline) / len(baseline))
        for i, baseline in baselines.items()
        if durations[i] * len(baseline) > 2 * sum(baseline)
    ]
    alerts = slow_run_alerts(materialize(make_runs_df(spark, rows)))
    assert (
        collect_sorted(alerts, "job_run_id", "baseline_runs", "baseline_seconds")
        == expected
    )


def test_hourly_load_sums_to_duration_of_multi_year_run(spark):
    start = NOON + timedelta(minutes=10)
    duration = timedelta(days=800, microseconds=250_000)
    hourly_load = collect_sorted(
        hourly_capacity_load(
            make_runs_df(
                spark, [run("r1", "a", start=start, completed_on=start + duration)]
            )
        )
    )
    assert len(hourly_load) == 800 * 24 + 1
    assert (
        sum(busy_seconds for _, _, _, busy_seconds, _ in hourly_load)
        == duration.total_seconds()
    )
