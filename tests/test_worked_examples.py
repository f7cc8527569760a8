"""Test each analysis query on a small dataset against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from runledger.queries import events, lineage, performance, reliability, reports
from runledger.sources.tables import JOB_RUNS, RUN_RECORDS, STATE_EVENTS
from tests.support import NOON, event, record, collect_sorted, run, write_rows

OK, BAD = "SUCCEEDED", "FAILED"
HOUR, DAY = 60, 24 * 60
# The queries' as-of time is 19 hours after NOON.
NOW = 19 * HOUR


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def january(day: int) -> date:
    return date(2024, 1, day)


def make_run_series(
    job: str, states: list[str], start: int = 0, step: int = 1
) -> list[dict]:
    return [
        run(f"{job}{start + n * step}", job, state, at(start + n * step))
        for n, state in enumerate(states)
    ]


def timed(job: str, durations: list[int], start: int = 0, step: int = 1) -> list[dict]:
    runs = make_run_series(job, [OK] * len(durations), start, step)
    return [
        row | {"execution_time_seconds": Decimal(seconds)}
        for row, seconds in zip(runs, durations)
    ]


def active(
    run_id: str, job: str, start: int, end: int, capacity: int | None = None
) -> dict:
    return run(
        run_id,
        job,
        start=at(start),
        completed_on=at(end),
        max_capacity=capacity and Decimal(capacity),
    )


def after(*run_ids: str) -> list[dict]:
    return [{"job_name": run_id.upper(), "job_run_id": run_id} for run_id in run_ids]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, runs=(), records=(), deliveries=()):
        for table, rows in (
            (JOB_RUNS, runs),
            (RUN_RECORDS, records),
            (STATE_EVENTS, deliveries),
        ):
            write_rows(rows, table.schema, table.path_in(str(tmp_path)))
        return collect_sorted(query(spark, str(tmp_path)))

    return run_query


def test_flaky_jobs(ask):
    runs = (
        make_run_series("a", [OK, BAD, "STOPPED", BAD, OK, BAD])
        + make_run_series("b", [OK, OK])
        + make_run_series("c", [BAD])
    )
    assert ask(reliability.flaky_jobs, runs) == [
        ("a", 5, 3, 0.75, 0.5, 1.0),
        ("b", 2, 0, 0.0, None, 0.0),
    ]


def test_failure_incidents(ask):
    assert ask(
        reliability.failure_incidents,
        make_run_series("a", [BAD, "TIMEOUT", BAD, OK, BAD]),
    ) == [
        ("a", "a0", at(0), None, 2, at(2), at(3), 180.0),
        ("a", "a4", at(4), None, 1, at(4), None, None),
    ]


def test_shared_outages(ask):
    # Three of six jobs fail in the first hour, three of three in the second, and three of seven in the third.
    jobs_by_hour = [("abc", "xyz"), ("bcd", ""), ("abc", "wxyz")]
    runs = [
        run(
            f"{job}{hour}", job, BAD if job in failed_jobs else OK, at(hour * HOUR + 59)
        )
        for hour, (failed_jobs, succeeded_jobs) in enumerate(jobs_by_hour)
        for job in failed_jobs + succeeded_jobs
    ]
    assert ask(reliability.shared_outages, runs) == [(at(0), at(2 * HOUR), 9, 6, 4)]


def test_stuck_runs(ask):
    runs = [
        run(run_id, "a", "RUNNING", at(NOW - 61))
        for run_id in ("hung", "stale", "in_time")
    ]
    runs.append(run("lost", "a", "WAITING", None, recorded_at=at(NOW - 2881)))
    states = {"hung": ("RUNNING", 60), "stale": (OK, 60), "in_time": ("RUNNING", 61)}
    records = [
        record(1, "a", run_id, state, timeout_minutes=timeout)
        for run_id, (state, timeout) in states.items()
    ]
    assert ask(reliability.stuck_runs, runs, records) == [
        ("hung", "a", "RUNNING", 3660.0, 60, "RUNNING", "hung"),
        ("lost", "a", "WAITING", 172_860.0, 2880, None, "unknown"),
        ("stale", "a", "RUNNING", 3660.0, 60, OK, "stale_row"),
    ]


def test_overdue_jobs(ask):
    runs = (
        make_run_series("late", [OK] * 4, NOW - 61, 10)
        + make_run_series("just", [OK] * 4, NOW - 60, 10)
        + make_run_series("few", [OK] * 3)
    )
    assert ask(reliability.overdue_jobs, runs) == [
        ("late", at(NOW - 31), 600.0, 1860.0)
    ]


def test_job_status_board(ask):
    runs = make_run_series("a", [BAD, OK, BAD, BAD, "RUNNING"]) + [
        run("b0", "b", BAD, None, error_message="boom")
    ]
    assert ask(reliability.job_status_board, runs) == [
        ("a", "a4", "RUNNING", at(4), None, at(1), 2, True),
        ("b", "b0", BAD, None, "boom", None, 1, False),
    ]


def test_error_signatures(ask):
    errors = [
        ("b", " Row 12\tBAD\nat line 1", 0),
        ("a", "row 7 bad", -10 * DAY),
        ("c", None, 5),
    ]
    runs = [
        run(job, job, BAD, at(start), error_message=error)
        for job, error, start in errors
    ]
    assert ask(reliability.error_signatures, runs) == [
        ("", 1, 1, at(5), at(5), True, "c"),
        ("row # bad", 2, 2, at(-10 * DAY), at(0), False, "a"),
    ]


def test_run_state_history(ask):
    states = ["RUNNING", "RUNNING", None, "RUNNING"]
    records = [
        record(n, "a", "r", state, observed_at=at(n)) for n, state in enumerate(states)
    ]
    assert ask(reliability.run_state_history, records=records + records[:1]) == [
        ("r", 1, "a", "RUNNING", at(0), at(2), 2),
        ("r", 2, "a", None, at(2), at(3), 1),
        ("r", 3, "a", "RUNNING", at(3), None, 1),
    ]


def test_reconcile_run_table(ask):
    runs = [
        run("same", "a", max_capacity=Decimal("2.68")),
        run("old", "a", "RUNNING"),
        run("alone", "a"),
    ]
    records = [
        record(1, "a", "same", OK, max_capacity=2.675),
        record(2, "b", "old", BAD),
        record(3, "a", "new", OK),
    ]
    assert ask(reliability.reconcile_run_table, runs, records) == [
        ("alone", "orphan", None, OK, None),
        ("new", "missing", None, None, OK),
        ("old", "stale", "job_name,job_state", "RUNNING", BAD),
    ]


def test_run_table_quality(ask):
    invalid_run = run(
        "r2",
        "a",
        "failed",
        at(NOW + 1),
        completed_on=NOON,
        execution_time_seconds=Decimal(-1),
    )
    runs = [
        run("r1", "a", BAD, None, error_message=""),
        invalid_run,
        run("r3", "a", "RUNNING"),
    ]
    assert ask(reliability.run_table_quality, runs) == [("a", 3, 1, 1, 1, 1, 1, 1, 1)]


def test_reports_as_known(ask):
    records = [
        record(1, "a", "r", "RUNNING", started_on=at(-DAY), observed_at=at(-DAY)),
        record(2, "a", "r", BAD, started_on=at(-DAY), observed_at=at(NOW)),
    ]
    expected = [(january(30), "a", 1, 0, 0, 1), (january(31), "a", 1, 0, 1, 0)]
    assert ask(reports.reports_as_known, records=records) == expected


def test_week_over_week_changes(ask):
    previous_week = (
        make_run_series("a", [BAD, OK], -8 * DAY)
        + make_run_series("b", [BAD], -8 * DAY)
        + make_run_series("c", [OK], -8 * DAY)
    )
    current_week = (
        make_run_series("a", [BAD, BAD, OK, OK])
        + make_run_series("b", [BAD, OK])
        + make_run_series("d", [OK])
    )
    assert ask(reports.week_over_week_changes, previous_week + current_week) == [
        ("a", 4, 2, 2, 1, 1, 1, "same"),
        ("b", 2, 1, 1, 1, 2, 2, "better"),
        ("c", 0, 1, 0, 0, None, 3, "gone"),
        ("d", 1, 0, 0, 0, 3, None, "new"),
    ]


def test_chronic_top_failures(ask):
    # Five jobs run on the 27th and are ranked from the 28th. A failure on the 29th drops job "e" from the top five.
    runs = [run(job, job, start=at(-3 * DAY)) for job in "abcde"] + [
        run("z", "z", BAD, at(-DAY))
    ]
    assert ask(reports.chronic_top_failures, runs) == [
        *[
            (job, 4, january(28), january(31), rank, 4)
            for rank, job in enumerate("abcd", 1)
        ],
        ("e", 2, january(28), january(29), 5, 2),
        ("z", 2, january(30), january(31), 1, 2),
    ]


def test_multi_window_metrics(ask):
    runs = timed("a", [1, 2], -2 * DAY) + make_run_series("b", [BAD, BAD], -20 * DAY)
    assert ask(reports.multi_window_metrics, runs) == [
        (1, None, 0, 0, 0, 0.0, None),
        (7, None, 2, 2, 0, 100.0, Decimal("1.50")),
        (7, "a", 2, 2, 0, 100.0, Decimal("1.50")),
        (30, None, 4, 2, 2, 50.0, Decimal("1.50")),
        (30, "a", 2, 2, 0, 100.0, Decimal("1.50")),
        (30, "b", 2, 0, 2, 0.0, None),
    ]


def test_duration_percentiles(ask):
    assert ask(
        performance.duration_percentiles, timed("a", list(range(11, 0, -1)))
    ) == [("a", 11, 1, 6, 10, 11, 11)]


def test_duration_outliers(ask):
    # The median is 11; the absolute deviations are 1 (eight runs), 6 and 10.
    runs = timed("a", [10, 10, 10, 10, 12, 12, 12, 12, 17, 1])
    assert ask(performance.duration_outliers, runs) == [
        ("a9", "a", 1, 11.0, 1.0, -10.0)
    ]


def test_slow_run_alerts(ask):
    runs = timed("a", [10, 10, 10, 10, 60, 41, 47])
    assert ask(performance.slow_run_alerts, runs) == [
        ("a5", "a", at(5), 41, 5, 20.0, 2.05)
    ]


def test_duration_trends(ask):
    (trend,) = ask(
        performance.duration_trends,
        timed("a", [10, 13, 16, 19, 22], NOW - 5 * DAY, DAY),
    )
    assert trend[:2] == ("a", 5) and trend[2:] == pytest.approx((3, 25, 1))


def test_capacity_usage_rollup_and_costliest_jobs(ask):
    unmetered_run = run(
        "r2", "b", BAD, execution_time_seconds=Decimal(10), max_capacity=Decimal(3)
    )
    runs = [run("r1", "a", dpu_seconds=Decimal(10)), unmetered_run]
    assert ask(performance.costliest_jobs, runs) == [
        ("a", 10, 2, 0.25, 1.0),
        ("b", 30, 1, 0.75, 0.75),
    ]
    assert ask(performance.capacity_usage_rollup, runs) == [
        ("all", None, None, 2, 1, 40, 30),
        ("day", None, january(30), 2, 1, 40, 30),
        ("job", "a", None, 1, 0, 10, 0),
        ("job", "b", None, 1, 1, 30, 30),
        ("job_day", "a", january(30), 1, 0, 10, 0),
        ("job_day", "b", january(30), 1, 1, 30, 30),
    ]


def test_peak_concurrency(ask):
    runs = [
        active("r1", "a", 0, 10, 9),
        active("r2", "a", 10, DAY, 1),
        active("r3", "b", 20, 30),
    ]
    assert ask(performance.peak_concurrency, runs) == [
        (january(30), 2, at(20), 9),
        (january(31), 1, at(12 * HOUR), 1),
    ]


def test_hourly_capacity_load(ask):
    runs = [active("r1", "a", 30, 2 * HOUR, 4), active("r2", "a", 0, 15)]
    assert ask(performance.hourly_capacity_load, runs) == [
        (at(0), 2, 1, 2700.0, 2.0),
        (at(HOUR), 1, 1, 3600.0, 4.0),
    ]


def test_overlapping_runs(ask):
    runs = [
        active("r1", "a", 0, 10),
        active("r2", "a", 0, 5),
        active("r3", "a", 4, 20),
        active("r4", "a", 20, 30),
    ]
    assert ask(performance.overlapping_runs, runs) == [
        ("r2", "a", at(0), 1, 300.0),
        ("r3", "a", at(4), 2, 360.0),
    ]


def test_retries(ask):
    attempts = [
        ("r0", BAD, 0, None),
        ("r1", BAD, 1, "r0"),
        ("r2", OK, 2, "r1"),
        ("s", BAD, 2, "r2"),
        ("t", OK, 1, "gone"),
    ]
    records = [
        record(1, "a", run_id, state, attempt=n, previous_run_id=prev_id)
        for run_id, state, n, prev_id in attempts
    ]
    assert ask(lineage.retry_chains, records=records) == [
        *[(f"r{depth}", "a", "r0", depth, 3) for depth in range(3)],
        ("s", "a", "s", 0, 1),
        ("t", "a", "t", 0, 1),
    ]
    assert ask(lineage.retry_adjusted_metrics, records=records) == [
        ("a", 3, 2, 1, 1, 1, pytest.approx(200 / 3))
    ]


def test_workflow_lineage_with_fan_in(ask):
    steps = [("a", 1, ""), ("b", 2, "a"), ("c", 50, ""), ("d", 4, "bc")]
    records = [
        record(
            1,
            run_id.upper(),
            run_id,
            BAD,
            started_on=at(n),
            execution_time_seconds=duration,
            predecessor_runs=after(*upstream_ids),
        )
        for n, (run_id, duration, upstream_ids) in enumerate(steps)
    ]
    assert ask(lineage.workflow_executions, records=records) == [
        ("a", 4, 4, 4, at(0), None)
    ]
    paths = [
        ("a", "A", 1.0, 0),
        ("b", "B", 3.0, 1),
        ("c", "C", 50.0, 0),
        ("d", "D", 54.0, 2),
    ]
    assert ask(lineage.critical_paths, records=records) == paths
    assert ask(lineage.job_blast_radius, records=records) == [
        ("A", 1, 2, 2),
        ("B", 1, 1, 1),
        ("C", 1, 1, 1),
    ]
    assert ask(lineage.failure_root_causes, records=records) == [
        ("a", "A", "a", "A", 0, 3),
        ("b", "B", "a", "A", 1, 3),
        ("c", "C", "c", "C", 0, 1),
        ("d", "D", "a", "A", 2, 3),
    ]


def test_state_transitions(ask):
    state_events = [
        ("r1", "RUNNING", 0),
        ("r1", "STARTING", 0),
        ("r1", BAD, 1),
        ("r1", BAD, 9),
        ("r2", BAD, 3),
    ]
    deliveries = [
        event("a", run_id, state, at(minutes))
        for run_id, state, minutes in [*state_events, ("r2", "RUNNING", 0)]
    ]
    expected = [
        ("a", "RUNNING", BAD, 2, 120.0, 180.0),
        ("a", "STARTING", "RUNNING", 1, 0.0, 0.0),
    ]
    assert ask(events.state_transitions, deliveries=deliveries) == expected


def test_event_delivery_quality(ask):
    deliveries = [event("a", "r", received_at=at(minutes)) for minutes in (6, 60)] + [
        event("a", "r", BAD, at(1))
    ]
    assert ask(events.event_delivery_quality, deliveries=deliveries) == [
        ("main", january(30), 3, 2, 1, 360.0, 1)
    ]


def test_event_record_disagreement(ask):
    records = [
        record(1, "a", "r", "RUNNING", observed_at=at(1)),
        record(2, "a", "r", BAD, observed_at=at(9)),
    ]
    deliveries = [event("a", "r", BAD, at(minutes)) for minutes in (0, 1, 2)]
    assert ask(
        events.event_record_disagreement, records=records, deliveries=deliveries
    ) == [
        (january(30), BAD, False, None, 1, 1),
        (january(30), BAD, True, "RUNNING", 2, 1),
    ]
