"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runledger.session import preferring
from runledger.sources.events import flatten_events
from runledger.sources.tables import ALL_TABLES, JOB_RUNS, RUN_RECORDS, STATE_EVENTS
from runledger.storage.versions import VersionLog
from runledger.vocabulary import EVENT_DETAIL_TYPE, EVENT_SOURCE

Rows = Iterable[dict[str, Any] | tuple]


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOON = utc("2024-01-30 12:00")


def event(
    job: str | None,
    run_id: str | None,
    state: str | None = "RUNNING",
    event_time: datetime = NOON,
    **overrides,
) -> dict:
    return {
        "event_id": f"{run_id}-{state}-{event_time:%d%H%M%S}",
        "event_time": event_time,
        "received_at": event_time,
        "account": "main",
        "source": EVENT_SOURCE,
        "detail_type": EVENT_DETAIL_TYPE,
        "detail": {"job_name": job, "job_run_id": run_id, "state": state},
    } | overrides


def record(
    record_id: int, job: str | None, run_id: str | None, state: str | None, **overrides
) -> dict:
    run_fields = {"job_name": job, "job_run_id": run_id, "job_state": state}
    return (
        {"record_id": record_id, "observed_at": NOON, "started_on": NOON}
        | run_fields
        | overrides
    )


def run(
    run_id: str,
    job: str,
    state: str = "SUCCEEDED",
    start: datetime | None = NOON,
    **overrides,
) -> dict:
    return {
        "job_run_id": run_id,
        "job_name": job,
        "job_state": state,
        "started_on": start,
        "recorded_at": NOON,
    } | overrides


def arrow_table(rows: Rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def write_rows(rows: Rows, schema: str, path: str | Path) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def make_events_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return flatten_events(make_df(spark, STATE_EVENTS.schema, rows))


def make_records_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, RUN_RECORDS.schema, rows)


def make_runs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        JOB_RUNS.schema,
        [{"id": row_id} | row for row_id, row in enumerate(rows, 1)],
    )


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, inputs: Iterable[Any]
) -> list[Any]:
    """Evaluate an expression over column ``x`` and return the results in input order."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return df.select(expression).toArrow().column(0).to_pylist()


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by value for deterministic comparison."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[column].to_pylist() for column in columns or table.column_names])

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in floats_last]

    return sorted(rows, key=sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path_in(data_dir)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the reference SQL, which may omit only ``id`` and ``event_json``."""
    expected = run_sql(sql, data_dir)
    ignored_columns = {"id", "event_json"} - set(expected.column_names)
    actual_fields = [
        (field.name, field.type)
        for field in actual.schema
        if field.name not in ignored_columns
    ]
    assert actual_fields == [(field.name, field.type) for field in expected.schema], (
        actual_fields,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted(actual, *expected.column_names), collect_sorted(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    if "id" in ignored_columns and "id" in actual.column_names:
        id_pairs = set(collect_sorted(actual, "id", "job_run_id"))
        assert (
            len(id_pairs)
            == len({id_ for id_, _ in id_pairs if id_ > 0})
            == len({run_id for _, run_id in id_pairs})
        )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


@contextmanager
def crash_at_commit(number: int, committed: bool = False) -> Iterator[None]:
    """Simulate a crash just before the ``number``-th commit across all tables, or just after if ``committed``."""
    publish = VersionLog.publish
    call_counter = count(1)

    def publish_with_crash(*args) -> None:
        should_crash = next(call_counter) == number
        if committed or not should_crash:
            publish(*args)
        if should_crash:
            raise OSError("made-up crash")

    with patch.object(VersionLog, "publish", publish_with_crash):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    with preferring(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
