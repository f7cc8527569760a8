"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from runledger.operators.digest import firing_digests
from runledger.operators.events import filter_accepted_events
from runledger.operators.mapping import RUN_FIELDS
from runledger.operators.metrics import summarize_jobs, filter_to_window
from runledger.queries import events, fields, performance, reliability, reports
from runledger.queries.dataset import WINDOW, create_seeded_target, load_stored_runs
from runledger.sources.events import EventFormat, read_events
from runledger.sources.tables import RUN_RECORDS
from runledger.storage import keyed_table
from runledger.streaming.ingest import upsert_latest_records
from tests.support import (
    NOON,
    make_df,
    physical_plan,
    count_scanned_rows,
    run,
    make_runs_df,
)


def test_report_uses_one_pruned_scan_and_partial_aggregation_before_one_shuffle(
    spark, settings, sample_dir
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(reports.report_columns(spark, sample_dir))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == 1
        and "partial_max" in plan
    )
    assert "GreaterThanOrEqual(started_on" in plan
    assert "completed_on" not in plan


def test_window_filter_is_pushed_down_to_every_wide_scan_after_upserts(
    spark, settings, sample_dir
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table = create_seeded_target(spark, sample_dir).table
    for run_id in ("r1", "r2", "r1"):
        table.upsert(make_runs_df(spark, [run(run_id, "a")]))
    scans = re.findall(
        "FileScan.*",
        physical_plan(summarize_jobs(filter_to_window(table.read(), WINDOW))),
    )
    wide_scans = [scan for scan in scans if "job_name" in scan]
    assert wide_scans and all(
        "GreaterThanOrEqual(started_on" in scan for scan in wide_scans
    )
    assert "completed_on" not in "".join(scans)


def test_small_upsert_prunes_buckets_and_columns_and_assigns_ids_only_to_new_keys(
    spark, settings, sample_dir, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plan = physical_plan(
        create_seeded_target(spark, sample_dir).table.resolve(
            make_runs_df(spark, [run("r1", "a")])
        )
    )
    scans = re.findall("FileScan.*", plan)
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*_bucket", scan) for scan in scans
    )
    assert "job_name" not in "".join(scans) and "max(id" not in plan
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)
    assert re.search(
        r"Window.*\n.*Sort.*\n.*Exchange.*\n.*Project \[job_run_id#\d+, pmod[^]]*\]\n.*LeftAnti",
        plan,
    )


def test_lookup_scans_only_buckets_of_requested_runs(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 20_000)
    table = upsert_latest_records(
        RUN_RECORDS.stream(spark, RUN_RECORDS.path_in(sample_dir)),
        RUN_FIELDS,
        str(tmp_path),
    )
    assert (
        0
        < count_scanned_rows(table.read(around=make_runs_df(spark, [run("r1", "a")])))
        < table.read().count() / 10
    )


def test_pending_firing_pushes_down_its_one_week_range(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(
        firing_digests(
            load_stored_runs(spark, sample_dir),
            make_df(spark, "fired_at TIMESTAMP", [(NOON,)]),
        )
    )
    assert re.search(
        r"GreaterThanOrEqual\(started_on,2024-01-23.*LessThan\(started_on,2024-01-30",
        plan,
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        reports.top_failed_jobs(spark, sample_dir)
    )
    assert "TakeOrderedAndProject" in physical_plan(
        reports.recently_recorded_runs(spark, sample_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(reports.chronic_top_failures(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query", [fields.map_run_fields, fields.coercion_losses, fields.export_schema_drift]
)
def test_export_json_is_parsed_once(spark, sample_dir, query):
    assert physical_plan(query(spark, sample_dir)).count("from_json(") == 1


def test_event_json_is_parsed_once_when_filtered(spark, tmp_path):
    accepted = filter_accepted_events(
        read_events(spark, str(tmp_path), EventFormat.JSON)
    )
    assert physical_plan(accepted).count("from_json(") == 1


@pytest.mark.parametrize(
    "query",
    [
        events.event_record_disagreement,
        performance.overlapping_runs,
        performance.peak_concurrency,
        reliability.flaky_jobs,
        reports.reports_as_known,
    ],
)
def test_sequence_queries_avoid_expensive_joins_single_partitions_and_python_udfs(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin|SinglePartition|Python", plan
    )
