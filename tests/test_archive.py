"""Tests for archiving old runs."""

from datetime import date

import pytest

from runledger.plans.archive import archive_runs, read_archive
from runledger.storage.run_table import RunTable
from tests.support import crash_at_commit, collect_sorted, run, make_runs_df, utc

CUTOFF = utc("2024-01-24 07:00")


@pytest.fixture
def table(spark, tmp_path) -> RunTable:
    runs = [
        run("at_cutoff", "a", "FAILED", CUTOFF),
        run("open", "a", "RUNNING", utc("2023-01-01")),
        run("odd_state", "a", "FAILED ", utc("2023-01-01")),
        run("no_start", "a", "ERROR", None, recorded_at=utc("2024-01-02 23:59")),
        run("old", "a", "SUCCEEDED", utc("2024-01-24 06:59"), id=900),
    ]
    table = RunTable(spark, str(tmp_path / "runs"))
    table.create_from(make_runs_df(spark, runs))
    return table


@pytest.mark.parametrize("committed", [False, True])
def test_reruns_after_crash_do_not_lose_or_duplicate_rows(
    spark, table, tmp_path, committed
):
    path = str(tmp_path / "archive")
    with crash_at_commit(1, committed), pytest.raises(OSError, match="crash"):
        archive_runs(table, CUTOFF, path)
    assert read_archive(table, path).isEmpty()
    for _ in range(2):
        archive_runs(table, CUTOFF, path)

    archived = collect_sorted(spark.read.parquet(path), "job_run_id", "archive_date")
    assert archived == [("no_start", date(2024, 1, 2)), ("old", date(2024, 1, 24))]
    assert collect_sorted(table.read(), "job_run_id") == [
        ("at_cutoff",),
        ("odd_state",),
        ("open",),
    ]


def test_later_cutoff_appends_to_archive_and_archived_ids_are_not_reused(
    spark, table, tmp_path
):
    path = str(tmp_path / "archive")
    archive_runs(table, CUTOFF, path)
    archive_runs(table, utc("2024-01-25"), path)
    table.upsert(make_runs_df(spark, [run("new", "a")]))

    assert collect_sorted(read_archive(table, path), "job_run_id") == [
        ("at_cutoff",),
        ("no_start",),
        ("old",),
    ]
    assert dict(collect_sorted(table.read(), "job_run_id", "id"))["new"] > 900
