"""Tests for field mappings, constraints and user-defined conversions."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from runledger.operators.constraints import cast_to_stored_types, with_violations
from runledger.operators.exports import map_exports
from runledger.operators.mapping import RUN_FIELDS, TEXT, Field, map_records
from runledger.sources.tables import JOB_RUNS
from tests.support import make_df, record, make_records_df, collect_sorted


def validate_exports(spark, runs, mapping=RUN_FIELDS):
    defaults = {"JobName": "load", "Id": "r1", "JobRunState": "RUNNING"}
    payloads = [
        (export_id, json.dumps({"JobRun": defaults | run}))
        for export_id, run in enumerate(runs)
    ]
    mapped = map_exports(
        make_df(spark, "export_id INT, payload STRING", payloads), mapping
    )
    return cast_to_stored_types(
        with_violations(mapped, mapping, F.col("unfit")), mapping
    )


def test_table_schema_is_derived_from_mapping(spark):
    assert RUN_FIELDS.table_schema == StructType.fromDDL(JOB_RUNS.schema)
    custom_mapping = RUN_FIELDS.without("dpu_seconds").adding(
        Field("Queue", "queue", TEXT)
    )
    assert custom_mapping.table_schema.names[-3:] == [
        "allocated_capacity",
        "queue",
        "recorded_at",
    ]


def test_invalid_mapping_raises_value_error():
    with pytest.raises(ValueError, match="key"):
        RUN_FIELDS.without("job_run_id")
    with pytest.raises(ValueError, match="twice"):
        RUN_FIELDS.adding(Field("Name", "job_name", TEXT))
    with pytest.raises(ValueError, match="Not mapped"):
        RUN_FIELDS.without("jobname")


def test_unparseable_numbers_become_null_but_constraint_violations_reject_record(spark):
    cases = [
        ({"ExecutionTime": "abc", "AllocatedCapacity": "3.7", "Unmapped": 1}, ""),
        (
            {
                "JobName": "\U0001f69a" * 255,
                "JobRunState": "",
                "MaxCapacity": 999999.994,
            },
            "",
        ),
        ({"MaxCapacity": 999999.995}, "max_capacity"),
        ({"ExecutionTime": "1e400"}, "execution_time_seconds"),
        ({"AllocatedCapacity": 3_000_000_000}, "allocated_capacity"),
        ({"AllocatedCapacity": 1e30}, "allocated_capacity"),
        ({"StartedOn": "junk", "CompletedOn": 1704153600}, "completed_on,started_on"),
        (
            {"JobName": "n" * 256, "Id": None, "JobRunState": "s" * 51},
            "job_name,job_run_id,job_state",
        ),
    ]
    actual = collect_sorted(
        validate_exports(spark, [run for run, _ in cases]), "export_id", "violations"
    )
    assert actual == [
        (export_id, violations) for export_id, (_, violations) in enumerate(cases)
    ]


def test_numbers_are_rounded_from_shortest_decimal_representation(spark):
    result = validate_exports(
        spark, [{"ExecutionTime": 2.675, "MaxCapacity": "-1.005", "DPUSeconds": 5e-05}]
    )
    assert collect_sorted(
        result, "execution_time_seconds", "max_capacity", "dpu_seconds"
    ) == [(Decimal("2.68"), Decimal("-1.01"), Decimal("0.0001"))]


def test_source_key_can_map_to_two_columns(spark):
    mapping = RUN_FIELDS.adding(Field("ExecutionTime", "duration_as_sent", TEXT))
    result = validate_exports(spark, [{"ExecutionTime": "12s"}], mapping)
    assert collect_sorted(result, "execution_time_seconds", "duration_as_sent") == [
        (None, "12s")
    ]


def convert_worker_types(spark, worker_types, **kwargs):
    mapping = RUN_FIELDS.adding(
        Field(
            "WorkerType",
            "size",
            TEXT,
            IntegerType(),
            record_column="worker_type",
            **kwargs,
        )
    )
    records = [
        record(i, "load", "r1", "RUNNING", worker_type=text)
        for i, text in enumerate(worker_types)
    ]
    mapped = cast_to_stored_types(
        map_records(make_records_df(spark, records), mapping, "record_id"), mapping
    )
    return [row.size for row in mapped.orderBy("record_id").collect()]


def test_python_conversion_skips_nulls_and_returns_null_on_value_or_type_error(spark):
    def parse_size(text):
        assert text is not None
        return len(7) if text == "type" else int(text)

    assert convert_worker_types(
        spark, ["4", None, "four", "type"], conversion=parse_size
    ) == [4, None, None, None]


def test_unexpected_conversion_error_fails_job(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        convert_worker_types(spark, ["0"], conversion=lambda text: 1 // int(text))


def test_column_expression_conversion_preserves_nulls(spark):
    assert convert_worker_types(
        spark, ["abc", None], expression=lambda text: F.zeroifnull(F.length(text))
    ) == [3, None]


def test_plain_callable_receives_original_json_value(spark):
    mapping = RUN_FIELDS.adding(
        Field("X", "upper", str.upper),
        Field("X", "number", int),
        Field("X", "length", len),
    )
    raw_values = ['a"]', "12", 4.8, True, {"k": [1]}, None, 10**30]
    result = validate_exports(
        spark, [{"X": value} for value in raw_values], mapping
    ).orderBy("export_id")
    assert list(
        map(tuple, result.select("upper", "number", "length", "violations").collect())
    ) == [
        ('A"]', None, "3", ""),
        ("12", 12, "2", ""),
        (None, 4, None, ""),
        (None, 1, None, ""),
        (None, None, "1", ""),
        (None, None, None, ""),
        (None, None, None, "number"),
    ]
