"""Parse loosely typed JSON exports of run records, of the form ``{"JobRun": {...}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.json_values import parse_object, to_text
from runledger.operators.mapping import RUN_FIELDS, RUN_ID, TIME, FieldMapping

_ENVELOPE_KEY = "JobRun"


def parse_exported_run(run_ddl: str) -> Column:
    """Parse the run object in the ``payload`` column as the DDL type ``run_ddl``, or return null if it is missing."""
    return parse_object(F.col("payload"), f"{_ENVELOPE_KEY} {run_ddl}")[_ENVELOPE_KEY]


def unwrap_exports(exports: DataFrame, mapping: FieldMapping = RUN_FIELDS) -> DataFrame:
    """Add a ``run`` struct with the raw values of the mapped keys, or null if the payload cannot be parsed."""
    fields_ddl = ", ".join(f"`{key}` STRING" for key in mapping.source_keys)
    return exports.withColumn("run", parse_exported_run(f"STRUCT<{fields_ddl}>"))


def extract_export_keys(exports: DataFrame) -> DataFrame:
    """Return each export's run ID, job name, export ID (as ``record_id``) and ``payload``."""
    # Explode blocks predicate pushdown: a filter pushed through a plain projection would parse the payload again.
    parsed = exports.withColumn(
        "run",
        F.explode(F.array(parse_exported_run("STRUCT<JobName STRING, Id STRING>"))),
    )
    keys = to_text(F.col("run.Id")).alias(RUN_ID), to_text(F.col("run.JobName")).alias(
        "job_name"
    )
    return parsed.select(*keys, F.col("export_id").alias("record_id"), "payload")


def map_exports(exports: DataFrame, mapping: FieldMapping = RUN_FIELDS) -> DataFrame:
    """Add the mapped fields, coerced but not yet rounded or validated.

    ``readable`` indicates whether the payload contains a run. The ``unfit`` struct flags each
    column that is null because its value could not be converted.
    """
    mapped_cols, error_flags = [], []
    for field in mapping.fields:
        raw = F.col("run")[field.source_key]
        mapped_cols.append(field.from_json(raw))
        error_flags.append(
            (field.reader.convert(raw).isNull() & field.reader.claims(raw)).alias(
                field.column
            )
        )
    return unwrap_exports(exports, mapping).select(
        *exports.columns,
        F.col("run").isNotNull().alias("readable"),
        *mapped_cols,
        F.struct(*error_flags).alias("unfit"),
    )


def has_invalid_timestamp(mapping: FieldMapping = RUN_FIELDS) -> Column:
    """Return a predicate for mapped exports with a timestamp that is not a valid ISO string."""
    return F.lit(True).isin(
        [F.col("unfit")[column] for column in mapping.columns_with(TIME)]
    )
