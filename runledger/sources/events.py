"""Read state-change events from Parquet tables or JSON Lines files into a common flat schema.

Both formats provide ``event_id``, ``event_time``, ``source``, ``detail_type``, ``job_name``,
``job_run_id`` and ``state``. Parquet adds the delivery metadata ``received_at`` and ``account``; JSON adds
``corrupt_line``.
"""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.json_values import (
    only_string,
    parse_object,
    to_text,
    to_timestamp,
)
from runledger.sources.tables import BATCH_LIMIT_OPTIONS, STATE_EVENTS, to_stream_path

_JSON_SCHEMA = """id STRING, time STRING, source STRING, `detail-type` STRING,
                  detail STRUCT<jobName: STRING, jobRunId: STRING, state: STRING>"""


class EventFormat(StrEnum):
    """Supported event storage formats."""

    PARQUET = "parquet"
    JSON = "json"


def read_events(
    spark: SparkSession, path: str, event_format: EventFormat = EventFormat.PARQUET
) -> DataFrame:
    """Read the events at ``path`` as a batch DataFrame."""
    if event_format == EventFormat.JSON:
        return parse_event_lines(
            spark.read.text(path, recursiveFileLookup=True), strict_keys=True
        )
    return flatten_events(STATE_EVENTS.read(spark, path))


def stream_events(
    spark: SparkSession,
    path: str,
    event_format: EventFormat = EventFormat.PARQUET,
    options: Mapping[str, str] = BATCH_LIMIT_OPTIONS,
) -> DataFrame:
    """Read the events at ``path`` as a streaming DataFrame."""
    if event_format == EventFormat.JSON:
        reader = spark.readStream.options(**options)
        return parse_event_lines(
            reader.text(to_stream_path(spark, path), recursiveFileLookup=True),
            strict_keys=True,
        )
    return flatten_events(STATE_EVENTS.stream(spark, path, options))


def read_event_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines files at ``path`` into a typed DataFrame, keeping corrupt lines and non-string keys."""
    return parse_event_lines(spark.read.text(path, recursiveFileLookup=True))


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the run keys and state in ``detail`` into top-level columns, which are null if ``detail`` is null."""
    return events.select("*", "detail.*").drop("detail")


def parse_event_lines(lines: DataFrame, strict_keys: bool = False) -> DataFrame:
    """Parse the JSON in column ``value``. Blank lines are skipped.

    A line that is not a complete JSON object, or whose detail is neither an object nor null, is kept
    in ``corrupt_line`` with every other column null. Non-string values in string fields are returned as
    JSON text. With ``strict_keys``, a non-string job name or run ID becomes null, as it cannot identify a run.
    """
    line = F.col("value")
    event = F.col("event")
    parse_key = only_string if strict_keys else to_text
    # Explode blocks predicate pushdown. With a plain projection, a downstream filter would reparse the line per field.
    parsed = lines.filter(F.trim(line) != "").withColumn(
        "event", F.explode(F.array(parse_object(line, _JSON_SCHEMA)))
    )
    return parsed.select(
        to_text(event["id"]).alias("event_id"),
        to_timestamp(event["time"]).alias("event_time"),
        to_text(event["source"]).alias("source"),
        to_text(event["detail-type"]).alias("detail_type"),
        parse_key(event["detail"]["jobName"]).alias("job_name"),
        parse_key(event["detail"]["jobRunId"]).alias("job_run_id"),
        to_text(event["detail"]["state"]).alias("state"),
        F.when(event.isNull(), line).alias("corrupt_line"),
    )
