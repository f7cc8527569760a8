"""Tests for report publishing, checked against a worked example."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from runledger.operators.metrics import (
    ReportWindow,
    job_metrics,
    last_failure_per_job,
    filter_to_window,
)
from runledger.plans import report
from runledger.plans.report_csv import (
    read_csv_records,
    read_report_csv,
    write_report_csv,
)
from runledger.sources.tables import REPORT_FIRINGS
from tests.support import make_df, collect_sorted, run, make_runs_df, utc

WINDOW = ReportWindow(utc("2024-01-31 07:00"))

# Synthetic runs: run id, job, state, start, duration, error.
RUNS = [
    ("r01", "alpha", "FAILED", "2024-01-25 01:00", "10.00", "disk full"),
    ("r02", "alpha", "FAILED", "2024-01-26 01:00", "20.00", "out of memory"),
    ("r03", "alpha", "SUCCEEDED", "2024-01-27 01:00", "31.00", None),
    ("r04", "beta", "SUCCEEDED", "2024-01-24 07:00", "1.00", None),
    ("r05", "beta", "FAILED", "2024-01-28 02:00:00.12", "1.01", 'bad "id", row 7'),
    ("r06", "beta", "FAILED", "2024-01-24 06:59:59.999999", "99.00", "too old"),
    ("r07", "gamma", "RUNNING", "2024-01-30 03:00", None, None),
    ("r08", "gamma", "FAILED", None, "5.00", "never started"),
    ("r09", "delta", "STOPPED", "2024-01-29 04:00", "4.00", None),
    ("r10", "delta", "TIMEOUT", "2024-01-29 04:00", "8.00", "timed out"),
    ("r11", "epsilon", "SUCCEEDED", "2024-02-02 00:00", "7.00", None),
    ("r12", "zeta", "succeeded", "2024-01-30 05:00", "0.00", None),
    ("r13", "eta", "FAILED", "2024-01-01 00:00", "3.00", "stale"),
]

EXPECTED_CSV = """\
job_name,total_runs,success_count,failure_count,last_run_state,last_run_time,avg_execution_time_seconds,\
last_error_message
alpha,3,1,2,SUCCEEDED,2024-01-27 01:00:00+00:00,20.33,
beta,2,1,1,FAILED,2024-01-28 02:00:00.120000+00:00,1.01,"bad ""id"", row 7"
delta,2,0,0,TIMEOUT,2024-01-29 04:00:00+00:00,6.00,timed out
epsilon,1,1,0,SUCCEEDED,2024-02-02 00:00:00+00:00,7.00,
gamma,1,0,0,RUNNING,2024-01-30 03:00:00+00:00,,
zeta,1,0,0,succeeded,2024-01-30 05:00:00+00:00,0.00,
"""


@pytest.fixture
def runs(spark):
    rows = [
        run(run_id, job, state, start and utc(start), error_message=error)
        | {"execution_time_seconds": duration and Decimal(duration)}
        for run_id, job, state, start, duration, error in RUNS
    ]
    return make_runs_df(spark, rows)


@pytest.fixture
def folder(spark, tmp_path):
    return report.ReportFolder(spark, str(tmp_path / "reports"))


def test_published_report_matches_expected_csv_and_digest(runs, folder):
    assert report.publish_daily_report(runs, WINDOW, folder)

    csv_file = Path(folder.csv_path(WINDOW.report_date))
    assert csv_file.read_bytes() == EXPECTED_CSV.encode()
    digest = folder.read(report.DIGESTS)
    assert collect_sorted(digest, "job_rank", "job_name") == list(
        enumerate(["alpha", "beta", "delta", "epsilon", "gamma"], 1)
    )
    totals = collect_sorted(
        digest,
        "all_runs",
        "all_successes",
        "all_failures",
        "distinct_jobs",
        "success_rate_text",
    )
    assert set(totals) == {(10, 3, 3, 6, "30.0%")}
    assert set(collect_sorted(digest, "csv_name")) == {(csv_file.name,)}


def test_last_failure_retains_error_superseded_by_later_success(runs):
    failures = last_failure_per_job(filter_to_window(runs, WINDOW))
    assert collect_sorted(failures, "job_name", "last_error_message", "superseded")[
        0
    ] == ("alpha", "out of memory", True)


def test_empty_window_publishes_nothing(runs, folder):
    assert not report.publish_daily_report(
        runs.filter("job_name = 'eta'"), WINDOW, folder
    )
    assert not Path(folder.path).exists()


def test_rerun_overwrites_only_its_date_partition(runs, folder):
    previous_window = ReportWindow(WINDOW.as_of - timedelta(days=1), days=30)
    report.publish_daily_report(runs, previous_window, folder)
    report.publish_daily_report(runs, WINDOW, folder)
    report.publish_daily_report(runs.filter("job_name = 'alpha'"), WINDOW, folder)

    for output, previous_day_count in ((report.METRICS, 7), (report.DIGESTS, 5)):
        row_counts = collect_sorted(folder.read(output).groupBy("report_date").count())
        assert row_counts == [
            (date(2024, 1, 30), previous_day_count),
            (date(2024, 1, 31), 1),
        ]
    assert (
        read_csv_records(folder.spark, folder.csv_path(date(2024, 1, 31))).count() == 2
    )
    assert Path(folder.csv_path(date(2024, 1, 30))).read_text().count("\n") == 8


def test_backfill_leaves_published_metrics_unchanged(runs, folder):
    report.publish_daily_report(runs, WINDOW, folder)
    published = collect_sorted(folder.read(report.METRICS))
    report.publish_rolling_metrics(runs, folder)
    assert collect_sorted(folder.read(report.METRICS)) == published
    backfilled = folder.read(report.ROLLING_METRICS).filter(
        "report_date = '2024-01-31'"
    )
    assert collect_sorted(backfilled, "job_rank", "job_name") == list(
        enumerate(["alpha", "beta", "delta", "gamma", "zeta"], 1)
    )


def test_csv_round_trip_preserves_metrics_across_multiple_partitions(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "9000",
        }
    )
    errors = [
        '"\n"',
        "a,b\r\nc\n",
        " padded ",
        "\\",
        "#",
        "x" * 30_000 + "\n" * 50,
        *[None] * 200,
    ]
    rows = [
        run(f"r{i}", f'jöb "{i}"', error_message=errors[i % 206]) for i in range(400)
    ]
    metrics = job_metrics(make_runs_df(spark, rows), WINDOW)
    path = str(tmp_path / "report.csv")
    write_report_csv(metrics, path)
    assert collect_sorted(read_report_csv(spark, path)) == collect_sorted(metrics)


def test_schedule_publishes_only_pending_reports(spark, runs, folder):
    def process_firings(*times):
        firings = [
            {"firing_id": firing_id, "fired_at": utc(time)}
            for firing_id, time in enumerate(times)
        ]
        report.publish_scheduled_reports(
            runs, make_df(spark, REPORT_FIRINGS.schema, firings), folder
        )
        return set(folder.read(report.FIRING_DIGESTS).inputFiles())

    initial_times = [
        "2023-12-30 07:00",
        "2024-01-26 07:00",
        "2024-01-26 07:00",
        "2024-01-29 03:00",
    ]
    first_files = process_firings(*initial_times)
    later_files = process_firings(
        *initial_times, "2024-01-29 07:00", "2024-01-31 07:00"
    )

    assert collect_sorted(
        folder.read(report.FIRING_DIGESTS), "fired_at", "total_runs"
    ) == [
        (utc("2024-01-26 07:00"), 4),
        (utc("2024-01-29 07:00"), 8),
        (utc("2024-01-31 07:00"), 9),
    ]
    assert [Path(file).parent.name for file in first_files & later_files] == [
        "report_date=2024-01-26"
    ]
