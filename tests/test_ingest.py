"""End-to-end tests for ingesting and backfilling events and records into the run table."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from runledger.operators import joins
from runledger.operators.events import EventPattern
from runledger.operators.lookup import audit_events
from runledger.operators.mapping import RUN_FIELDS, TEXT, Field
from runledger.operators.upsert import assign_ids
from runledger.plans import backfill, extracts
from runledger.plans.ingest import IngestTarget, InputKind, ingest_events, replay_events
from runledger.queries import ingest, ingest_sql
from runledger.queries.dataset import AS_OF
from runledger.sources import scratch
from runledger.sources.events import (
    EventFormat,
    read_event_archive,
    read_events,
    stream_events,
)
from runledger.sources.sinks import BatchId
from runledger.sources.tables import (
    JOB_RUNS,
    RUN_EXPORTS,
    RUN_RECORDS,
    STATE_EVENTS,
    TRIGGER_RULES,
)
from runledger.storage.run_table import RunTable
from runledger.streaming.ingest import upsert_latest_records, start_ingest
from runledger.vocabulary import EVENT_DETAIL_TYPE, EVENT_SOURCE
from tests.support import (
    NOON,
    assert_matches_sql,
    crash_at_commit,
    event,
    make_events_df,
    make_df,
    record,
    make_records_df,
    collect_sorted,
    run,
    write_rows,
)

LATER = NOON + timedelta(hours=1)


@pytest.fixture
def target(spark, tmp_path) -> IngestTarget:
    return IngestTarget(
        RunTable(spark, str(tmp_path / "runs")), str(tmp_path / "quarantine"), NOON
    )


def test_every_event_is_written_quarantined_or_filtered(spark, target):
    records = [
        record(1, "load", "r1", "RUNNING"),
        record(2, "load", "r1", "SUCCEEDED"),
        record(3, "load", "r2", "RUNNING"),
        record(4, "load", "r2", None),
        record(5, "load", "r3", "RUNNING"),
    ]
    cases = [
        (event("load", "r1", "RUNNING"), "written"),
        (event("load", "r1", "RUNNING"), "written"),
        (event("load", "r2"), "refused"),
        (event(" ", "r3"), "not_found"),
        (event("load", "r4"), "not_found"),
        (event("load", ""), "invalid"),
        (event("load", "r5", detail=None), "invalid"),
        (event("load", "r3", "FAILED", source="elsewhere"), "filtered"),
    ]
    events = make_events_df(spark, [row for row, _ in cases])
    records = make_records_df(spark, records)
    expected = sorted((row["event_id"], outcome) for row, outcome in cases)

    ingest_events(events, records, target)

    assert collect_sorted(
        target.table.read(), "job_run_id", "job_state", "recorded_at"
    ) == [("r1", "SUCCEEDED", NOON)]
    quarantined = collect_sorted(
        target.read_quarantine(InputKind.EVENTS), "event_id", "reason"
    )
    assert quarantined == [
        row for row in expected if row[1] not in ("written", "filtered")
    ]
    audit = collect_sorted(audit_events(events, records), "event_json", "outcome")
    assert (
        sorted(
            (json.loads(event_json)["event_id"], outcome)
            for event_json, outcome in audit
        )
        == expected
    )


def test_creates_empty_table_when_no_events_are_accepted(spark, target):
    events = make_events_df(spark, [event("a", "r1")])
    records = make_records_df(spark, [record(1, "a", "r1", "RUNNING")])
    ingest_events(events, records, target, EventPattern(states=["FAILED"]))
    assert target.table.read().schema == RUN_FIELDS.table_schema
    assert target.table.read().isEmpty()


def test_upsert_overwrites_all_fields_except_id(spark, target):
    steps = [
        (record(1, "a", "r1", "RUNNING"), "inserted"),
        (record(2, "a", "r1", "FAILED", error_message="boom"), "changed"),
        (record(2, "a", "r1", "FAILED", error_message="boom"), "unchanged"),
        (record(3, "b", "r1", "SUCCEEDED"), "changed"),
    ]
    ids = set()
    for hours, (current, outcome) in enumerate(steps):
        write_time = NOON + timedelta(hours=hours)
        events = make_events_df(spark, [event(current["job_name"], "r1")])
        upserted = replay_events(
            events,
            make_records_df(spark, [current]),
            replace(target, write_time=write_time),
        )
        [(id_, *stored)] = collect_sorted(
            target.table.read(),
            "id",
            "job_name",
            "job_state",
            "error_message",
            "recorded_at",
        )
        assert stored == [
            current["job_name"],
            current["job_state"],
            current.get("error_message"),
            write_time,
        ]
        assert collect_sorted(upserted, "id", "outcome") == [(id_, outcome)]
        ids.add(id_)
    assert len(ids) == 1


def test_new_ids_are_unique_nearly_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("job_run_id"))
    ids = dict(collect_sorted(assign_ids(df, F.lit(99))))
    assert ids == dict(collect_sorted(assign_ids(df.repartition(3), F.lit(99))))
    assert (
        len(set(ids.values())) == 20_000
        and 99 < min(ids.values()) < max(ids.values()) < 25_000
    )


@pytest.mark.parametrize(
    "query", [ingest.ingest_event_stream, ingest.upsert_partitioned_runs]
)
def test_results_match_sql_with_broadcast_joins_disabled(
    spark, settings, monkeypatch, awkward_dir, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = query(spark, awkward_dir).toArrow()
    assert_matches_sql(result, getattr(ingest_sql, query.__name__.upper()), awkward_dir)
    existing_ids = collect_sorted(JOB_RUNS.load(spark, awkward_dir), "id", "job_run_id")
    assert set(existing_ids) < set(collect_sorted(result, "id", "job_run_id"))


def test_schema_evolution_adds_new_columns_and_preserves_unmapped_columns(
    spark, target, tmp_path
):
    old_records = [
        record(i, "a", f"r{i}", "RUNNING", allocated_capacity=i) for i in (1, 2)
    ]
    backfill.sync_records(make_records_df(spark, old_records), target)

    mapping = RUN_FIELDS.without("allocated_capacity").adding(
        Field("WorkerType", "worker_type", TEXT)
    )
    evolved_target = replace(
        target, table=RunTable(spark, str(tmp_path / "runs"), mapping)
    )
    new_records = [
        record(3, "a", run_id, "FAILED", allocated_capacity=2**40, worker_type="W.2X")
        for run_id in ("r2", "r3")
    ]
    replay_events(
        make_events_df(spark, [event("a", "r2"), event("a", "r3")]),
        make_records_df(spark, new_records),
        evolved_target,
    )

    actual = collect_sorted(
        target.table.read(), "job_run_id", "allocated_capacity", "worker_type"
    )
    assert actual == [("r1", 1, None), ("r2", 2, "W.2X"), ("r3", None, "W.2X")]


def test_backfill_rerun_changes_only_write_time(spark, target, awkward_dir):
    exports = RUN_EXPORTS.load(spark, awkward_dir)
    backfill.backfill_exports(exports, target)
    initial_runs = target.table.read()
    quarantined = collect_sorted(
        target.read_quarantine(InputKind.EXPORTS), "payload", "reason"
    )
    assert ('{"JobRun":null}', "unreadable") in quarantined and (
        '{"JobRun":{}}',
        "refused",
    ) in quarantined

    backfill.backfill_exports(exports, replace(target, write_time=LATER))
    assert collect_sorted(target.table.read()) == collect_sorted(
        initial_runs.withColumn("recorded_at", F.lit(LATER))
    )


def test_record_feed_resumes_from_first_uncommitted_batch(spark, target, tmp_path):
    next_week = NOON + timedelta(days=7)
    feed = [
        record(1, "a", "r1", "RUNNING"),
        record(2, "a", "r1", "FAILED", observed_at=next_week),
        record(3, "a", "r1", None, observed_at=next_week),
    ]
    log_path = str(tmp_path / "log")
    target.table.ensure()
    with crash_at_commit(2), pytest.raises(OSError, match="crash"):
        backfill.apply_record_feed(make_records_df(spark, feed), target, log_path)
    assert collect_sorted(target.table.read(), "job_state") == [("RUNNING",)]

    backfill.apply_record_feed(make_records_df(spark, feed), target, log_path)
    feed.append(
        record(4, "a", "r1", "STOPPED", observed_at=next_week + timedelta(hours=1))
    )
    backfill.apply_record_feed(make_records_df(spark, feed), target, log_path)

    change_log = collect_sorted(
        backfill.read_change_log(target.table, log_path),
        "recorded_at",
        "previous_state",
        "job_state",
    )
    assert [row[1:] for row in change_log] == [
        (None, "RUNNING"),
        ("RUNNING", "FAILED"),
        ("FAILED", "STOPPED"),
    ]
    assert collect_sorted(
        target.read_quarantine(InputKind.RECORDS), "record_id", "violations"
    ) == [(3, "job_state")]


def test_resumed_feed_processes_late_records_exactly_once(spark, target, tmp_path):
    log_path = str(tmp_path / "log")
    feed = [record(5, "a", "r1", "RUNNING")]
    backfill.apply_record_feed(make_records_df(spark, feed), target, log_path)
    feed += [
        record(6, "a", "r1", "FAILED"),
        record(2, "a", "r2", "RUNNING", observed_at=NOON - timedelta(seconds=1)),
        record(1, "a", "r3", None, observed_at=NOON - timedelta(days=30)),
    ]
    for _ in range(2):
        backfill.apply_record_feed(make_records_df(spark, feed * 2), target, log_path)

    assert collect_sorted(target.table.read(), "job_run_id", "job_state") == [
        ("r1", "FAILED"),
        ("r2", "RUNNING"),
    ]
    change_log = collect_sorted(
        backfill.read_change_log(target.table, log_path), "job_run_id", "job_state"
    )
    assert change_log == [("r1", "FAILED"), ("r1", "RUNNING"), ("r2", "RUNNING")]
    assert collect_sorted(target.read_quarantine(InputKind.RECORDS), "record_id") == [
        (1,)
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 60])
def test_feed_materializes_only_key_columns_for_any_batch_size(
    spark, target, tmp_path, monkeypatch, broadcast_bytes
):
    materialized_columns = set()
    write_table = scratch.write_table

    def write_table_spy(df, path):
        materialized_columns.update(df.columns)
        write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    log_path = str(tmp_path / "log")
    feed = [record(9, "a", "r1", "RUNNING")]
    backfill.apply_record_feed(make_records_df(spark, feed), target, log_path)
    feed += [
        record(1, "a", "r1", "FAILED"),
        record(2, "a", "r2", "RUNNING"),
        record(3, "a", "r2", None),
    ]
    backfill.apply_record_feed(make_records_df(spark, feed * 2), target, log_path)

    change_log = collect_sorted(
        backfill.read_change_log(target.table, log_path),
        "job_run_id",
        "job_state",
        "previous_state",
    )
    assert change_log == [
        ("r1", "FAILED", "RUNNING"),
        ("r1", "RUNNING", None),
        ("r2", "RUNNING", None),
    ]
    assert collect_sorted(target.read_quarantine(InputKind.RECORDS), "record_id") == [
        (3,)
    ]
    assert materialized_columns == {"record_id", "week_start", "job_run_id"}


def test_quarantine_appends_across_loads_and_overwrites_same_load_id(spark, target):
    assert target.read_quarantine(InputKind.EVENTS).isEmpty()
    for run_id, load_id in (
        ("first", None),
        ("second", None),
        ("named", "night-7"),
        ("named", "night-7"),
    ):
        events = make_events_df(spark, [event("a", run_id)])
        ingest_events(
            events, make_records_df(spark, []), replace(target, load_id=load_id)
        )
    # Synthetic export with trailing characters that make it invalid JSON.
    payload = '{"JobRun":{"JobName":"a","Id":"r1","JobRunState":"FAILED"}}],"x":[1'
    backfill.backfill_exports(
        make_df(spark, RUN_EXPORTS.schema, [(1, NOON, payload)]), target
    )

    assert collect_sorted(target.read_quarantine(InputKind.EVENTS), "job_run_id") == [
        ("first",),
        ("named",),
        ("second",),
    ]
    assert collect_sorted(
        target.read_quarantine(InputKind.EXPORTS), "payload", "reason"
    ) == [(payload, "unreadable")]
    assert target.table.read().isEmpty()


def test_untouched_run_is_not_flagged_as_written_when_write_time_matches(
    spark, tmp_path
):
    existing_runs = [
        run("untouched", "a", id=1, recorded_at=AS_OF),
        run("updated", "a", id=2),
    ]
    write_rows(existing_runs, JOB_RUNS.schema, JOB_RUNS.path_in(str(tmp_path)))
    write_rows(
        [record(1, "a", "updated", "FAILED")],
        RUN_RECORDS.schema,
        RUN_RECORDS.path_in(str(tmp_path)),
    )
    actual = collect_sorted(ingest.stamp_recorded_at(spark, str(tmp_path)))
    assert actual == [("untouched", AS_OF, False), ("updated", AS_OF, True)]


def test_lookup_uses_latest_parseable_export_even_if_it_fails_validation(spark, target):
    def make_export(export_id, run_id, **fields):
        return (
            export_id,
            NOON,
            json.dumps(
                {
                    "JobRun": {"JobName": "a", "Id": run_id, "JobRunState": "OLD"}
                    | fields
                }
            ),
        )

    exports = [
        make_export(1, "cut"),
        (2, NOON, make_export(2, "cut", JobRunState="NEW")[2][:-1]),
        make_export(3, "refused"),
    ]
    exports += [
        make_export(4, "refused", StartedOn=5),
        make_export(5, 7, AllocatedCapacity=4.8),
        make_export(6, "moved", JobName="b"),
    ]
    events = make_events_df(
        spark, [event("a", run_id) for run_id in ("cut", "refused", "7", "moved")]
    )
    rejected = ingest_events(
        events, make_df(spark, RUN_EXPORTS.schema, exports), target
    )

    stored = collect_sorted(
        target.table.read(), "job_run_id", "job_state", "allocated_capacity"
    )
    assert stored == [("7", "OLD", 4), ("cut", "OLD", None)]
    assert collect_sorted(rejected, "job_run_id", "reason") == [
        ("moved", "not_found"),
        ("refused", "refused"),
    ]


def test_out_of_order_record_does_not_overwrite_latest(spark, tmp_path):
    for record_id, state in ((2, "FAILED"), (1, "RUNNING")):
        write_rows(
            [record(record_id, "a", "r1", state)],
            RUN_RECORDS.schema,
            tmp_path / "in" / f"{record_id}.parquet",
        )
        latest = upsert_latest_records(
            RUN_RECORDS.stream(spark, str(tmp_path / "in")),
            RUN_FIELDS,
            str(tmp_path / "folded"),
        )
        assert collect_sorted(latest.read(), "record_id", "job_state") == [
            (2, "FAILED")
        ]


@pytest.mark.parametrize("committed", [False, True])
def test_stream_recovers_from_crash_and_reads_new_records(
    spark, target, tmp_path, committed
):
    def write_inputs(part, events, records):
        write_rows(events, STATE_EVENTS.schema, tmp_path / "events" / f"{part}.parquet")
        write_rows(
            records, RUN_RECORDS.schema, tmp_path / "records" / f"{part}.parquet"
        )

    def run_stream(write_time):
        start_ingest(
            stream_events(spark, str(tmp_path / "events")),
            RUN_RECORDS.stream(spark, str(tmp_path / "records")),
            replace(target, write_time=write_time),
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    initial_events = [event("a", "done"), event("a", "going"), event("a", "early")]
    write_inputs(
        1,
        initial_events,
        [record(1, "a", "done", "SUCCEEDED"), record(2, "a", "going", "RUNNING")],
    )
    run_stream(NOON)
    initial_ids = collect_sorted(target.table.read(), "job_run_id", "id")

    new_records = [
        record(3, "a", "going", "FAILED"),
        record(4, "a", "early", "RUNNING"),
    ]
    write_inputs(2, [event("a", "going", "FAILED"), event("a", "unknown")], new_records)
    with crash_at_commit(1, committed), pytest.raises(
        StreamingQueryException, match="crash"
    ):
        run_stream(LATER)
    run_stream(LATER)

    stored = target.table.read()
    assert collect_sorted(stored, "job_state", "recorded_at") == [
        ("FAILED", LATER),
        ("SUCCEEDED", NOON),
    ]
    assert collect_sorted(stored, "job_run_id", "id") == initial_ids
    assert collect_sorted(target.read_quarantine(InputKind.EVENTS), "job_run_id") == [
        ("early",),
        ("unknown",),
    ]


def test_running_stream_looks_up_latest_records_in_each_micro_batch(
    spark, target, tmp_path
):
    events_path = tmp_path / "events"
    records_path = tmp_path / "records"
    events_path.mkdir()
    records_path.mkdir()
    events = stream_events(spark, str(events_path))
    records = RUN_RECORDS.stream(spark, str(records_path))
    query = start_ingest(
        events,
        records,
        target,
        str(tmp_path / "checkpoint"),
        interval="100 milliseconds",
    )
    try:
        for batch_id, state in enumerate(["RUNNING", "FAILED"]):
            write_rows(
                [record(batch_id, "a", "r1", state)],
                RUN_RECORDS.schema,
                records_path / f"{batch_id}.parquet",
            )
            write_rows(
                [event("a", "r1")], STATE_EVENTS.schema, tmp_path / "whole.parquet"
            )
            (tmp_path / "whole.parquet").rename(events_path / f"{batch_id}.parquet")
            while not target.table.has_merged(BatchId(query.id, batch_id)):
                query.processAllAvailable()
            assert collect_sorted(target.table.read(), "job_state") == [(state,)]
    finally:
        query.stop()


def test_ingests_json_lines_and_quarantines_corrupt_lines(spark, target, tmp_path):
    def make_line(run_id):
        detail = {"jobName": "a", "jobRunId": run_id}
        return json.dumps(
            {"source": EVENT_SOURCE, "detail-type": EVENT_DETAIL_TYPE, "detail": detail}
        )

    # Synthetic lines, in order: valid, numeric run id, blank, truncated, and trailing garbage.
    archive_path = tmp_path / "events.jsonl"
    corrupt_lines = [make_line("r1")[:-1], make_line("r2") + '],"closed":true} junk']
    archive_path.write_text(
        "\n".join([make_line("r1"), make_line(7), "  ", *corrupt_lines])
    )
    record_rows = [
        record(1, "a", "r1", "RUNNING"),
        record(2, "a", "7", "RUNNING"),
        record(3, "a", "r2", "RUNNING"),
    ]
    write_rows(record_rows, RUN_RECORDS.schema, tmp_path / "records.parquet")
    records = RUN_RECORDS.stream(spark, str(tmp_path / "records.parquet"))
    events = stream_events(spark, str(archive_path), EventFormat.JSON)
    start_ingest(
        events, records, target, str(tmp_path / "checkpoint")
    ).awaitTermination()

    assert collect_sorted(target.table.read(), "job_run_id") == [("r1",)]
    quarantined = collect_sorted(
        target.read_quarantine(InputKind.EVENTS), "reason", "corrupt_line"
    )
    assert quarantined == [
        ("corrupt", corrupt_lines[0]),
        ("corrupt", corrupt_lines[1]),
        ("invalid", None),
    ]
    assert collect_sorted(
        read_events(spark, str(archive_path), EventFormat.JSON), "job_run_id"
    ) == [(None,)] * 3 + [("r1",)]
    assert collect_sorted(
        read_event_archive(spark, str(archive_path)), "job_run_id"
    ) == [(None,), (None,), ("7",), ("r1",)]


def test_extracts_are_partitioned_by_rule_or_verdict(spark, tmp_path):
    events = make_events_df(spark, [event("a", "early", "FAILED"), event("a", "lost")])
    rules = make_df(
        spark,
        TRIGGER_RULES.schema,
        [{"rule_id": 1}, {"rule_id": 2, "states": ["FAILED", None]}],
    )
    records = make_records_df(
        spark, [record(1, "a", "early", "FAILED", observed_at=LATER)]
    )
    extracts.write_routed_events(events, rules, str(tmp_path / "routed"))
    extracts.write_redrive_queues(events, records, str(tmp_path / "queues"))

    expected = {
        "routed/rule_id=1": [("early",), ("lost",)],
        "routed/rule_id=2": [("early",)],
        "queues/verdict=retry": [("early",)],
        "queues/verdict=dead": [("lost",)],
    }
    assert {
        path: collect_sorted(spark.read.parquet(str(tmp_path / path)), "job_run_id")
        for path in expected
    } == expected
