"""End-to-end tests for the command-line interface."""

from datetime import timedelta
from pathlib import Path

import pytest

from runledger.cli import main
from runledger.queries.catalog import all_queries
from runledger.sources.tables import (
    JOB_RUNS,
    REPORT_FIRINGS,
    RUN_EXPORTS,
    RUN_RECORDS,
    STATE_EVENTS,
)
from runledger.storage.run_table import read_runs
from tests.support import NOON, event, record, collect_sorted, run, write_rows

TARGET_ARGS = "--table {0}/runs --quarantine {0}/quarantine"
INPUT_ARGS = "--events {0}/state_events.parquet --records {0}/run_records.parquet"


@pytest.fixture
def command(spark, tmp_path, capsys):
    later = NOON + timedelta(hours=1)
    payload = '{"JobRun": {"JobName": "a", "Id": "exported", "JobRunState": "FAILED"}}'
    rows_by_table = {
        STATE_EVENTS: [event("a", "live"), event("a", "unknown")],
        RUN_RECORDS: [record(1, "a", "live", "RUNNING", observed_at=later)],
        JOB_RUNS: [run("stored", "a", id=5)],
        RUN_EXPORTS: [(1, NOON, payload)],
        REPORT_FIRINGS: [(1, later, "manual")],
    }
    for table, rows in rows_by_table.items():
        write_rows(rows, table.schema, table.path_in(str(tmp_path)))

    def run_command(line: str) -> str:
        main(line.format(tmp_path).split())
        return capsys.readouterr().out

    return run_command


def test_import_ingest_report_and_compact(spark, tmp_path, command):
    command("import-runs --input {0}/job_runs.parquet --table {0}/runs")
    stdout = command(
        f"ingest-and-report {INPUT_ARGS} {TARGET_ARGS} --reports {{0}}/reports --as-of 2024-01-31T07:00"
    )
    assert Path(stdout.split()[-1]).read_text().splitlines()[1].startswith("a,2,1,0,")
    assert "no report" in command(
        "report --table {0}/runs --reports {0}/reports --as-of 2024-02-01 --days 1"
    )

    assert len(command("compact --table {0}/runs").split()) == 2
    assert collect_sorted(read_runs(spark, f"{tmp_path}/runs"), "job_run_id") == [
        ("live",),
        ("stored",),
    ]


@pytest.mark.parametrize(
    ("line", "run_ids"),
    [
        (f"ingest {INPUT_ARGS}", ["live"]),
        (f"ingest {INPUT_ARGS} --sources elsewhere", []),
        (f"stream {INPUT_ARGS} --checkpoint {{0}}/checkpoint", ["live"]),
        (f"replay {INPUT_ARGS}", ["live"]),
        (f"redrive {INPUT_ARGS} --queues {{0}}/queues", ["live"]),
        ("backfill --exports {0}/run_exports.parquet", ["exported"]),
        ("apply-feed --records {0}/run_records.parquet --change-log {0}/log", ["live"]),
    ],
)
def test_write_commands_populate_run_table(spark, tmp_path, command, line, run_ids):
    command(f"{line} {TARGET_ARGS}")
    assert collect_sorted(read_runs(spark, f"{tmp_path}/runs"), "job_run_id") == list(
        zip(run_ids)
    )


@pytest.mark.parametrize("job", ["ingest", "stream --checkpoint {0}/checkpoint"])
@pytest.mark.parametrize(
    "records", ["--records {0}/typed.parquet", "--records {0}/loose.parquet --loose"]
)
def test_custom_mapping_adds_column_to_run_table(
    spark, tmp_path, command, job, records
):
    (tmp_path / "mapping.py").write_text(
        "from runledger.operators.mapping import RUN_FIELDS, Field\n"
        "def shout(text): return text.upper() + '!'\n"
        "MAPPING = RUN_FIELDS.adding(Field('LogGroupName', 'log_group', shout))\n"
    )
    typed_record = record(1, "a", "live", "RUNNING", log_group="jobs")
    write_rows(
        [typed_record],
        f"{RUN_RECORDS.schema}, log_group STRING",
        tmp_path / "typed.parquet",
    )
    payload = '{"JobRun": {"JobName": "a", "Id": "live", "JobRunState": "RUNNING", "LogGroupName": "jobs"}}'
    write_rows([(1, NOON, payload)], RUN_EXPORTS.schema, tmp_path / "loose.parquet")

    command(
        f"{job} --events {{0}}/state_events.parquet {records} {TARGET_ARGS} --mapping {{0}}/mapping.py"
    )
    assert collect_sorted(
        read_runs(spark, f"{tmp_path}/runs"), "job_run_id", "log_group"
    ) == [("live", "JOBS!")]


def test_old_runs_are_archived(spark, tmp_path, command):
    command("import-runs --input {0}/job_runs.parquet --table {0}/runs")
    command("archive --table {0}/runs --archive {0}/archive --cutoff 2024-02-01")
    assert read_runs(spark, f"{tmp_path}/runs").isEmpty()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/archive"), "job_run_id") == [
        ("stored",)
    ]


def test_builds_report_history_from_plain_parquet_table(spark, tmp_path, command):
    path_args = "--table {0}/job_runs.parquet --reports {0}/reports"
    command(f"backfill-reports {path_args} --days 3")
    command(f"scheduled-reports {path_args} --firings {{0}}/report_firings.parquet")
    assert spark.read.parquet(f"{tmp_path}/reports/rolling_metrics").count() == 3
    assert spark.read.parquet(f"{tmp_path}/reports/firing_digests").count() == 1


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in all_queries().items()
    )


def test_live_view_is_materialized_and_displayed(command):
    command("monitor active-runs --input {0}/state_events.parquet --path {0}/active")
    assert "unknown" in command("view active-runs --path {0}/active")


@pytest.mark.parametrize(("days", "jobs"), [(1, 0), (5, 1)])
def test_query_applies_lookback_window_to_live_run_table(
    spark, tmp_path, command, days, jobs
):
    command(
        "import-runs --input {0}/job_runs.parquet --table {0}/live/job_runs.parquet"
    )
    command(
        f"query distinct_jobs --data-dir {{0}}/live --as-of 2024-02-03 --days {days} --output {{0}}/answer"
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/answer")) == [(jobs,)]
