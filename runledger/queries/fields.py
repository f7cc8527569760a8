"""Queries for mapping, coercing and validating run fields."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from runledger.analytics import quality
from runledger.functions.text import first_line
from runledger.operators.constraints import is_accepted, cast_to_stored_types
from runledger.operators.exports import has_invalid_timestamp, map_exports
from runledger.operators.latest import get_current_records
from runledger.operators.mapping import (
    DOUBLE,
    RUN_FIELDS,
    TEXT,
    TIME,
    BIGINT,
    Coercion,
    Field,
    FieldMapping,
    map_records,
)
from runledger.plans.extracts import write_validated_records
from runledger.queries.dataset import new_output_path
from runledger.sources.tables import RUN_EXPORTS, RUN_RECORDS


def run_metadata_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job service's current record for each run, without validation or rounding."""
    return get_current_records(
        RUN_RECORDS.load(spark, data_dir), *RUN_FIELDS.record_columns
    )


def map_run_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export to typed, renamed columns, with flags for parse success and invalid timestamps."""
    mapped_df = map_exports(RUN_EXPORTS.load(spark, data_dir))
    return mapped_df.select(
        "export_id",
        "readable",
        *RUN_FIELDS.columns,
        has_invalid_timestamp().alias("bad_time"),
    )


def coerce_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the exported string fields. Numbers are cast to strings and empty strings are preserved."""
    return _load_coerced_fields(spark, data_dir, TEXT)


def coerce_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the exported floating-point fields. Unparseable values become null."""
    return _load_coerced_fields(spark, data_dir, DOUBLE)


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the exported integer fields. The number 4.8 truncates to 4; the string "4.8" becomes null."""
    return _load_coerced_fields(spark, data_dir, BIGINT)


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the exported timestamp fields. ISO 8601 strings without a time zone are treated as UTC."""
    return _load_coerced_fields(spark, data_dir, TIME)


def quantize_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the records' floating-point fields to the scale of their decimal columns."""
    return cast_to_stored_types(RUN_RECORDS.load(spark, data_dir)).select(
        "record_id", *RUN_FIELDS.columns_with(DOUBLE)
    )


def check_run_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected records separately, and return their violations and cast numeric fields."""
    accepted_df, rejected_df = write_validated_records(
        RUN_RECORDS.load(spark, data_dir), new_output_path(spark, "checked")
    )
    return accepted_df.unionByName(cast_to_stored_types(rejected_df)).select(
        "record_id",
        is_accepted().alias("accepted"),
        "violations",
        *RUN_FIELDS.columns_with(DOUBLE, BIGINT),
    )


def custom_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map records with custom coercions (a Python function and a Column expression), then deduplicate."""

    def parse_worker_size(worker_type: str) -> int:
        size_match = re.fullmatch(r"W\.([0-9]{1,4})X", worker_type)
        if not size_match:
            raise ValueError(f"Not a sized worker: {worker_type!r}")
        return int(size_match[1])

    def extract_error_headline(message: Column) -> Column:
        return F.coalesce(
            F.nullif(F.trim(first_line(message)), F.lit("")), F.lit("(blank)")
        )

    fields = (
        Field("Id", "job_run_id", TEXT),
        Field(
            "WorkerType",
            "worker_size",
            parse_worker_size,
            IntegerType(),
            record_column="worker_type",
        ),
        Field(
            "ErrorMessage",
            "error_headline",
            TEXT,
            expression=extract_error_headline,
            record_column="error_message",
        ),
    )
    mapping = FieldMapping(fields)
    return cast_to_stored_types(
        map_records(RUN_RECORDS.load(spark, data_dir), mapping, "record_id"), mapping
    ).distinct()


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported numeric values that lenient coercion converts to null, per day and field."""
    return quality.coercion_losses(RUN_EXPORTS.load(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types observed in the exports to detect schema drift."""
    return quality.export_schema_drift(RUN_EXPORTS.load(spark, data_dir))


def _load_coerced_fields(
    spark: SparkSession, data_dir: str, coercion: Coercion
) -> DataFrame:
    return map_exports(RUN_EXPORTS.load(spark, data_dir)).select(
        "export_id", *RUN_FIELDS.columns_with(coercion)
    )
