"""Maintain and report on a table of ETL job runs."""

import runpy
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import datetime, timezone
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from runledger.operators.events import JOB_STATE_CHANGES, EventPattern
from runledger.operators.mapping import RUN_FIELDS, FieldMapping
from runledger.operators.metrics import ReportWindow
from runledger.plans import archive, backfill, extracts, ingest, report
from runledger.queries.catalog import all_queries, describe_queries
from runledger.session import build_session
from runledger.sources.events import EventFormat, read_events, stream_events
from runledger.sources.sinks import write_table
from runledger.sources.tables import (
    JOB_RUNS,
    REPORT_FIRINGS,
    RUN_EXPORTS,
    RUN_RECORDS,
    Table,
)
from runledger.storage.run_table import RunTable, read_runs
from runledger.streaming.events import CleanEventLog, HourlyStateCounts
from runledger.streaming.failures import FailureBursts, FailureRateAlerts
from runledger.streaming.ingest import start_ingest
from runledger.streaming.metrics import LiveJobMetrics
from runledger.streaming.runs import ActiveRuns, RunLifecycles
from runledger.vocabulary import WINDOW_DAYS

_MONITORS = {
    "active-runs": ActiveRuns,
    "event-log": CleanEventLog,
    "failure-bursts": FailureBursts,
    "failure-rate-alerts": FailureRateAlerts,
    "hourly-state-counts": HourlyStateCounts,
    "job-metrics": LiveJobMetrics,
    "run-lifecycles": RunLifecycles,
}

_OPTIONS = {
    "--events": {"required": True, "help": "state-change events"},
    "--format": {
        "type": EventFormat,
        "choices": list(EventFormat),
        "default": "parquet",
        "help": "of the events",
    },
    "--sources": {
        "nargs": "+",
        "default": JOB_STATE_CHANGES.sources,
        "help": "event sources to accept",
    },
    "--detail-types": {
        "nargs": "+",
        "default": JOB_STATE_CHANGES.detail_types,
        "help": "event kinds to accept",
    },
    "--records": {"required": True, "help": "the job service's run records"},
    "--loose": {"action": "store_true", "help": "the records are JSON exports"},
    "--mapping": {
        "help": "a Python file that defines the field mapping as MAPPING (default: the ten run fields)"
    },
    "--exports": {"required": True, "help": "JSON exports of run records"},
    "--firings": {"required": True, "help": "calls of the report schedule"},
    "--table": {"required": True, "help": "the run table"},
    "--quarantine": {"required": True, "help": "the log of rejected input"},
    "--write-time": {
        "type": datetime.fromisoformat,
        "help": "recorded_at of the rows written (default: now)",
    },
    "--load-id": {
        "help": "a name for this load, so that a rerun does not quarantine its rejects twice"
    },
    "--archive": {"required": True, "help": "the archive of old runs"},
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ended runs before this time are moved",
    },
    "--change-log": {"required": True, "help": "the log of all writes"},
    "--queues": {
        "required": True,
        "help": "an unused folder for the events to retry and the dead ones",
    },
    "--checkpoint": {"required": True, "help": "where the stream keeps its progress"},
    "--interval": {
        "help": "time between micro-batches, such as '1 minute' (default: catch up and end)"
    },
    "--reports": {"required": True, "help": "the folder of published reports"},
    "--as-of": {"type": datetime.fromisoformat, "help": "report time (default: now)"},
    "--days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "length of the report window",
    },
    "--input": {"required": True, "help": "the Parquet files to read"},
    "--path": {
        "required": True,
        "help": "where the view keeps its result and progress",
    },
    "--data-dir": {"required": True, "help": "a folder with all input tables"},
    "--output": {
        "help": "an unused path for the whole result (default: show its first rows)"
    },
    "view": {
        "choices": _MONITORS,
        "help": "job-metrics reads run records, all others read events",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
}
_TARGET_OPTIONS = ("--table", "--mapping", "--quarantine", "--write-time", "--load-id")
_INGEST_OPTIONS = (
    "--events",
    "--format",
    "--sources",
    "--detail-types",
    "--records",
    "--loose",
    *_TARGET_OPTIONS,
)
_REPORT_OPTIONS = ("--reports", "--as-of", "--days")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert the runs referenced by a batch of events."""
    rejected = ingest.ingest_events(
        *_read_events_and_records(spark, args),
        _build_ingest_target(spark, args),
        _build_event_pattern(args),
    )
    print(f"Quarantined {rejected.count()} events.")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Upsert runs as their events arrive."""
    start_ingest(
        stream_events(spark, args.events, args.format),
        _resolve_records_table(spark, args).stream(spark, args.records),
        _build_ingest_target(spark, args),
        args.checkpoint,
        _build_event_pattern(args),
        args.interval,
    ).awaitTermination()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay historical events to repair the run table, and show the counts per outcome."""
    written = ingest.replay_events(
        *_read_events_and_records(spark, args),
        _build_ingest_target(spark, args),
        _build_event_pattern(args),
    )
    written.groupBy("outcome").count().show()


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Reingest the events that arrived before their run's first record."""
    events, records = _read_events_and_records(spark, args)
    queued = extracts.write_redrive_queues(events, records, args.queues)
    ingest.ingest_events(
        queued.filter("verdict = 'retry'").select(*events.columns),
        records,
        _build_ingest_target(spark, args),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Upsert loosely typed JSON exports."""
    backfill.backfill_exports(
        RUN_EXPORTS.read(spark, args.exports), _build_ingest_target(spark, args)
    )


def _apply_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert run records in weekly batches, and log every write."""
    records = _resolve_records_table(spark, args).read(spark, args.records)
    backfill.apply_record_feed(
        records, _build_ingest_target(spark, args), args.change_log
    )


def _import_runs(spark: SparkSession, args: Namespace) -> None:
    """Create the run table from a Parquet dump of an existing one."""
    RunTable(spark, args.table).create_from(JOB_RUNS.read(spark, args.input))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the run table into a single snapshot, and list its unused folders."""
    table = RunTable(spark, args.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old, completed runs from the run table to a dated archive."""
    archive.archive_runs(RunTable(spark, args.table), args.cutoff, args.archive)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily report."""
    window = _build_report_window(args)
    folder = report.ReportFolder(spark, args.reports)
    _print_report_status(
        report.publish_daily_report(read_runs(spark, args.table), window, folder),
        window,
        folder,
    )


def _ingest_and_report(spark: SparkSession, args: Namespace) -> None:
    """Ingest a batch of events, then publish the daily report."""
    events, records = _read_events_and_records(spark, args)
    window = _build_report_window(args)
    folder = report.ReportFolder(spark, args.reports)
    published = report.ingest_then_report(
        events,
        records,
        _build_ingest_target(spark, args),
        window,
        folder,
        _build_event_pattern(args),
    )
    _print_report_status(published, window, folder)


def _backfill_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish metrics for every report date."""
    report.publish_rolling_metrics(
        read_runs(spark, args.table),
        report.ReportFolder(spark, args.reports),
        args.days,
    )


def _publish_scheduled_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the pending digests triggered by the report schedule."""
    runs = read_runs(spark, args.table)
    firings = REPORT_FIRINGS.read(spark, args.firings)
    report.publish_scheduled_reports(
        runs, firings, report.ReportFolder(spark, args.reports), args.days
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming query that updates a live view."""
    monitor = _MONITORS[args.view](spark, args.path)
    open_stream = (
        RUN_RECORDS.stream if isinstance(monitor, LiveJobMetrics) else stream_events
    )
    monitor.start(open_stream(spark, args.input), args.interval).awaitTermination()


def _view(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current contents of a live view."""
    _write_or_show(_MONITORS[args.view](spark, args.path).read(), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables. Queries that take a report window use --as-of and --days."""
    query = all_queries()[args.name]
    options = (
        {"window": _build_report_window(args)}
        if "window" in signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, args.data_dir, **options), args.output)


_COMMANDS = {
    "ingest": (_ingest, _INGEST_OPTIONS),
    "stream": (_stream, (*_INGEST_OPTIONS, "--checkpoint", "--interval")),
    "replay": (_replay, _INGEST_OPTIONS),
    "redrive": (_redrive, ("--events", "--records", "--queues", *_TARGET_OPTIONS)),
    "backfill": (_backfill, ("--exports", *_TARGET_OPTIONS)),
    "apply-feed": (
        _apply_feed,
        ("--records", "--table", "--mapping", "--quarantine", "--change-log"),
    ),
    "import-runs": (_import_runs, ("--input", "--table")),
    "compact": (_compact, ("--table",)),
    "archive": (_archive, ("--table", "--archive", "--cutoff")),
    "report": (_report, ("--table", *_REPORT_OPTIONS)),
    "ingest-and-report": (_ingest_and_report, (*_INGEST_OPTIONS, *_REPORT_OPTIONS)),
    "backfill-reports": (_backfill_reports, ("--table", "--reports", "--days")),
    "scheduled-reports": (
        _publish_scheduled_reports,
        ("--table", "--firings", "--reports", "--days"),
    ),
    "monitor": (_monitor, ("view", "--input", "--path", "--interval")),
    "view": (_view, ("view", "--path", "--output")),
    "query": (_query, ("name", "--data-dir", "--as-of", "--days", "--output")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    parser = ArgumentParser(
        prog="runledger", description=__doc__, epilog="Times without a zone are UTC."
    )
    parser.set_defaults(
        format=EventFormat.PARQUET, loose=False, write_time=None, load_id=None
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].epilog = describe_queries()
    subparsers.choices["query"].formatter_class = RawDescriptionHelpFormatter
    args = parser.parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _read_events_and_records(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, args.events, args.format), _resolve_records_table(
        spark, args
    ).read(spark, args.records)


def _resolve_records_table(spark: SparkSession, args: Namespace) -> Table:
    return (
        RUN_EXPORTS
        if args.loose
        else ingest.build_records_table(spark, args.records, _mapping(args))
    )


def _mapping(args: Namespace) -> FieldMapping:
    return runpy.run_path(args.mapping)["MAPPING"] if args.mapping else RUN_FIELDS


def _build_ingest_target(spark: SparkSession, args: Namespace) -> ingest.IngestTarget:
    table = RunTable(spark, args.table, _mapping(args))
    return ingest.IngestTarget(table, args.quarantine, args.write_time, args.load_id)


def _build_event_pattern(args: Namespace) -> EventPattern:
    return EventPattern(args.sources, args.detail_types)


def _build_report_window(args: Namespace) -> ReportWindow:
    return ReportWindow(args.as_of or datetime.now(timezone.utc), args.days)


def _print_report_status(
    published: bool, window: ReportWindow, folder: report.ReportFolder
) -> None:
    print(
        f"Published {folder.csv_path(window.report_date)}"
        if published
        else "No runs in the window: no report."
    )


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_table(result, output_path)
    else:
        result.show(truncate=60)
