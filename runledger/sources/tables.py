"""Parquet source tables with explicit schemas, for batch and streaming reads."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from runledger.sources import files

# File source options that split a backlog into bounded micro-batches, so a failure loses at most one batch of work.
BATCH_LIMIT_OPTIONS = MappingProxyType({"maxBytesPerTrigger": str(256 * 1024**3)})


@dataclass(frozen=True)
class Table:
    """A source table's default name and DDL schema. Declared columns are never inferred."""

    name: str
    schema: str

    def path_in(self, data_dir: str) -> str:
        """Return the table's default path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def including(
        self, spark: SparkSession, path: str, columns: Sequence[StructField]
    ) -> "Table":
        """Return this table extended with any undeclared ``columns``, preferring the types stored at ``path``."""
        schema = StructType.fromDDL(self.schema)
        undeclared_columns = [
            column for column in columns if column.name not in schema.names
        ]
        if not undeclared_columns:
            return self
        file_schema = (
            spark.read.parquet(path).schema
            if files.list_names(spark, path)
            else StructType()
        )
        added_columns = [
            file_schema[col.name] if col.name in file_schema.names else col
            for col in undeclared_columns
        ]
        return replace(self, schema=StructType(schema.fields + added_columns).toDDL())

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files at ``path`` as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
    ) -> DataFrame:
        """Read the files at ``path`` as a streaming DataFrame."""
        return (
            spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(to_stream_path(spark, path))
        )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to an exact-match glob, since file streams require a directory or a glob."""
    if not files.is_file(spark, path):
        return path
    parent, separator, filename = path.rpartition("/")
    return f"{parent}{separator}{{{filename}}}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with exactly the columns of ``schema``, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


# One row per delivery of an event by the event bus.
STATE_EVENTS = Table(
    "state_events",
    """event_id STRING, event_time TIMESTAMP, received_at TIMESTAMP, account STRING, source STRING,
       detail_type STRING, detail STRUCT<job_name: STRING, job_run_id: STRING, state: STRING>""",
)

# History of each run as reported by the job service. The record with the highest record_id is current.
RUN_RECORDS = Table(
    "run_records",
    """record_id BIGINT, observed_at TIMESTAMP, job_name STRING, job_run_id STRING, job_state STRING,
       started_on TIMESTAMP, completed_on TIMESTAMP, execution_time_seconds DOUBLE, error_message STRING,
       max_capacity DOUBLE, allocated_capacity BIGINT, dpu_seconds DOUBLE, attempt INT,
       previous_run_id STRING, predecessor_runs ARRAY<STRUCT<job_name: STRING, job_run_id: STRING>>,
       trigger_kind STRING, worker_type STRING, timeout_minutes INT""",
)

# A plain Parquet copy of the run table, one row per run.
JOB_RUNS = Table(
    "job_runs",
    """id BIGINT, job_name STRING, job_run_id STRING, job_state STRING, started_on TIMESTAMP,
       completed_on TIMESTAMP, execution_time_seconds DECIMAL(12,2), error_message STRING,
       max_capacity DECIMAL(8,2), allocated_capacity INT, dpu_seconds DECIMAL(14,4), recorded_at TIMESTAMP""",
)

# The raw lines of archived JSON event files.
EVENT_ARCHIVE = Table("event_archive", "line_id BIGINT, archived_on DATE, line STRING")

# Loosely typed JSON exports of run records.
RUN_EXPORTS = Table(
    "run_exports", "export_id BIGINT, exported_at TIMESTAMP, payload STRING"
)

# Event patterns of the event bus rules. A null list matches any value.
TRIGGER_RULES = Table(
    "trigger_rules",
    """rule_id BIGINT, rule_name STRING, sources ARRAY<STRING>, detail_types ARRAY<STRING>,
       states ARRAY<STRING>, job_names ARRAY<STRING>""",
)

# Invocations of the report job.
REPORT_FIRINGS = Table(
    "report_firings", "firing_id BIGINT, fired_at TIMESTAMP, fired_by STRING"
)

ALL_TABLES = (
    STATE_EVENTS,
    RUN_RECORDS,
    JOB_RUNS,
    EVENT_ARCHIVE,
    RUN_EXPORTS,
    TRIGGER_RULES,
    REPORT_FIRINGS,
)
