"""Tests that streaming views converge to the correct result regardless of input order, batching or crashes."""

import re
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from runledger.queries import live_sql
from runledger.queries.dataset import AS_OF
from runledger.sources.events import stream_events
from runledger.sources.tables import RUN_RECORDS, STATE_EVENTS
from runledger.storage import keyed_table
from runledger.streaming.events import CleanEventLog, HourlyStateCounts
from runledger.streaming.failures import FailureBursts, FailureRateAlerts
from runledger.streaming.metrics import LiveJobMetrics
from runledger.streaming.runs import ActiveRuns, RunLifecycles
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_matches_sql,
    crash_at_commit,
    event,
    physical_plan,
    record,
    collect_sorted,
    write_rows,
)


class MonitorHarness:
    """Writes input files to a source directory and restarts the monitor for each catch-up run."""

    def __init__(self, spark, base_dir, make_monitor, table=STATE_EVENTS):
        self._spark = spark
        self._folder = base_dir
        self._make_monitor = make_monitor
        self._table = table
        self._files = 0

    def deliver(self, rows):
        self._files += 1
        write_rows(
            rows, self._table.schema, self._folder / "inbox" / f"{self._files}.parquet"
        )

    def catch_up(self, *rows, **monitor_options):
        if rows:
            self.deliver(rows)
        open_stream = (
            stream_events if self._table is STATE_EVENTS else self._table.stream
        )
        stream = open_stream(
            self._spark,
            str(self._folder / "inbox"),
            options={"maxFilesPerTrigger": "1"},
        )
        return (
            self._make_monitor(
                self._spark, str(self._folder / "view"), **monitor_options
            )
            .catch_up(stream)
            .toArrow()
        )


def minute(offset: int) -> datetime:
    return NOON + timedelta(minutes=offset)


@pytest.mark.parametrize(
    ("make_monitor", "table", "sql"),
    [
        pytest.param(
            CleanEventLog, STATE_EVENTS, live_sql.STREAM_EVENT_DEDUP, id="log"
        ),
        pytest.param(
            HourlyStateCounts,
            STATE_EVENTS,
            live_sql.STREAM_HOURLY_STATE_COUNTS,
            id="counts",
        ),
        pytest.param(
            ActiveRuns, STATE_EVENTS, live_sql.STREAM_ACTIVE_RUNS, id="active"
        ),
        pytest.param(
            RunLifecycles, STATE_EVENTS, live_sql.STREAM_RUN_LIFECYCLES, id="lifecycles"
        ),
        pytest.param(
            FailureRateAlerts,
            STATE_EVENTS,
            live_sql.STREAM_FAILURE_RATE_ALERTS,
            id="alerts",
        ),
        pytest.param(
            FailureBursts, STATE_EVENTS, live_sql.STREAM_FAILURE_BURSTS, id="bursts"
        ),
        pytest.param(
            partial(LiveJobMetrics, as_of=AS_OF),
            RUN_RECORDS,
            live_sql.STREAM_JOB_METRICS,
            id="metrics",
        ),
    ],
)
def test_out_of_order_batches_match_sql_after_restart_and_crash(
    spark, tmp_path, awkward_dir, make_monitor, table, sql
):
    rows = generate_edge_case_tables()[table]
    harness = MonitorHarness(spark, tmp_path, make_monitor, table)
    harness.catch_up(*rows[0::3])
    # Crash right after the batch's first table commit, which falls between commits for monitors with two tables.
    with crash_at_commit(1, committed=True), pytest.raises(
        StreamingQueryException, match="crash"
    ):
        harness.catch_up(*rows[1::3])
    assert_matches_sql(harness.catch_up(*rows[2::3]), sql, awkward_dir)


def test_late_event_does_not_reopen_completed_run(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, ActiveRuns)
    assert collect_sorted(
        harness.catch_up(event("a", "r1", "RUNNING"), event("a", "r1", "STARTING")),
        "state",
    ) == [("RUNNING",)]
    harness.deliver([event("a", "r1", "FAILED", minute(5))])
    assert (
        collect_sorted(harness.catch_up(event("a", "r1", "STOPPING", minute(9)))) == []
    )


def test_advancing_event_time_marks_idle_run_overdue_until_late_terminal_event(
    spark, tmp_path
):
    harness = MonitorHarness(spark, tmp_path, RunLifecycles)
    assert collect_sorted(
        harness.catch_up(event("a", "r1"), event("b", "r2", None, minute(120))),
        "overdue",
    ) == [(False,)]
    assert collect_sorted(
        harness.catch_up(event("b", "r2", None, minute(121))), "overdue"
    ) == [(True,)]
    completed = harness.catch_up(event("a", "r1", "STOPPED", minute(3)))
    assert collect_sorted(completed, "elapsed_seconds", "overdue") == [(180, False)]


def test_late_successes_retract_alert(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, FailureRateAlerts)
    assert (
        harness.catch_up(*[event("a", f"f{i}", "FAILED") for i in range(3)]).num_rows
        == 6
    )
    assert (
        harness.catch_up(*[event("a", f"s{i}", "SUCCEEDED") for i in range(4)]).num_rows
        == 0
    )


def test_late_failure_merges_two_bursts(spark, tmp_path):
    harness = MonitorHarness(spark, tmp_path, FailureBursts)
    assert (
        harness.catch_up(
            event("a", "r1", "FAILED"), event("a", "r1", "FAILED", minute(60))
        ).num_rows
        == 2
    )
    assert collect_sorted(harness.catch_up(event("a", "r2", "FAILED", minute(30)))) == [
        ("a", NOON, minute(60), 2)
    ]


def test_job_metrics_drop_runs_when_job_name_changes_or_window_advances(
    spark, tmp_path
):
    now = datetime.now(timezone.utc)
    harness = MonitorHarness(spark, tmp_path, LiveJobMetrics, RUN_RECORDS)
    first_batch = [
        record(1, "old", "r1", "FAILED"),
        record(2, "misnamed", "r2", "RUNNING", started_on=now),
    ]
    assert collect_sorted(harness.catch_up(*first_batch, as_of=NOON), "job_name") == [
        ("misnamed",),
        ("old",),
    ]
    metrics = harness.catch_up(record(3, "renamed", "r2", "SUCCEEDED", started_on=now))
    assert collect_sorted(metrics, "job_name", "total_runs", "last_run_state") == [
        ("renamed", 1, "SUCCEEDED")
    ]


def test_runs_expire_from_sliding_window_without_new_records(spark, tmp_path):
    now = datetime.now(timezone.utc)
    ages = [
        timedelta(days=7, minutes=5),
        timedelta(days=7, minutes=-30),
        timedelta(days=8),
        timedelta(days=1),
    ]
    records = [
        record(i, "a", f"r{i}", "FAILED", started_on=now - age)
        for i, age in enumerate(ages)
    ]
    harness = MonitorHarness(spark, tmp_path, LiveJobMetrics, RUN_RECORDS)
    assert collect_sorted(
        harness.catch_up(*records, as_of=now - timedelta(days=2)), "total_runs"
    ) == [(4,)]
    assert collect_sorted(harness.catch_up(), "total_runs") == [(2,)]


def test_batch_recomputes_only_affected_days(spark, tmp_path):
    records = [
        record(day, "a", f"r{day}", "RUNNING", started_on=NOON - timedelta(days=day))
        for day in range(5)
    ]
    harness = MonitorHarness(
        spark, tmp_path, partial(LiveJobMetrics, as_of=NOON), RUN_RECORDS
    )
    harness.catch_up(*records)
    assert collect_sorted(
        harness.catch_up(record(9, "a", "r0", "FAILED")), "total_runs", "failure_count"
    ) == [(5, 1)]
    assert spark.read.parquet(f"{tmp_path}/view/tallies/data").count() == 5 + 1


def test_time_filter_is_pushed_down_to_stored_burst_scans(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    harness = MonitorHarness(spark, tmp_path, FailureBursts)
    plans = []
    write_table = keyed_table.write_table
    harness.catch_up(event("a", "r1", "FAILED"))
    harness.catch_up(event("a", "r2", "FAILED", minute(100)))

    def capture_plan_and_write(df, path):
        plans.append(physical_plan(df))
        write_table(df, path)

    monkeypatch.setattr(keyed_table, "write_table", capture_plan_and_write)
    assert harness.catch_up(event("a", "r3", "FAILED", minute(200))).num_rows == 3
    scans = re.findall(r"FileScan parquet \[[^]]*last_failed_at.*", "".join(plans))
    assert scans and all("GreaterThanOrEqual(last_failed_at" in scan for scan in scans)
