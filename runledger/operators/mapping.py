"""The field mapping: the single source of truth for which run fields are stored, and how.

Column names, coercions, constraints and the run table's schema are all derived from it.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from runledger.functions import json_values
from runledger.functions.conversions import get_intermediate_type, make_conversion_udf

RUN_ID = "job_run_id"


@dataclass(frozen=True)
class Coercion:
    """A conversion from a loosely typed JSON value to ``data_type``.

    A value that fails the ``claims`` predicate silently becomes null. A value that passes it but
    that ``convert`` cannot handle, such as a malformed timestamp, makes its record invalid.
    """

    data_type: DataType
    convert: Callable[[Column], Column]
    claims: Callable[[Column], Column] = json_values.is_present


TEXT = Coercion(StringType(), json_values.to_text)
TIME = Coercion(TimestampType(), json_values.to_timestamp)
DOUBLE = Coercion(DoubleType(), json_values.to_double, json_values.is_numeric)
BIGINT = Coercion(LongType(), json_values.to_bigint, json_values.is_countable)

# Column types inferred when the conversion is a built-in Python constructor.
_CONSTRUCTOR_TYPES = ((int, LongType()), (float, DoubleType()), (bool, BooleanType()))


@dataclass(frozen=True)
class Field:
    """A mapping from one source field to a run table column.

    Python converters are never called on null. A ``ValueError`` or ``TypeError`` from one yields null, and any
    other exception fails the job.

    Attributes:
        source_key: The key in a JSON export.
        column: The column name in the run table.
        coercion: How to parse the value: a built-in :class:`Coercion`, or any Python function of the raw
            value, such as ``str.upper``.
        stored_as: The column type, if it differs from the coercion's. Python functions default to string.
        required: Whether nulls are rejected.
        max_length: The maximum string length, in code points.
        conversion: An additional Python function applied to the coerced value.
        expression: A final Column transformation that runs in the JVM. It should return null for an invalid
            value, as ``try_cast`` does, since an error here fails the job.
        record_column: The column name in typed run records, if it differs from ``column``.
    """

    source_key: str
    column: str
    coercion: Coercion | Callable[[Any], Any] = TEXT
    stored_as: DataType | None = None
    required: bool = False
    max_length: int | None = None
    conversion: Callable[[Any], Any] | None = None
    expression: Callable[[Column], Column] | None = None
    record_column: str | None = None

    @property
    def reader(self) -> Coercion:
        """The built-in coercion, or ``TEXT`` (which accepts any value) if ``coercion`` is a Python function."""
        return self.coercion if isinstance(self.coercion, Coercion) else TEXT

    @property
    def stored_type(self) -> DataType:
        """The type of the field's column in the run table."""
        last_converter = self.conversion or self.coercion
        inferred_types = (
            data_type
            for constructor, data_type in _CONSTRUCTOR_TYPES
            if constructor is last_converter
        )
        return self.stored_as or next(inferred_types, self.reader.data_type)

    def from_json(self, raw: Column) -> Column:
        """Convert a raw JSON value and alias it to the target column."""
        if self.coercion is self.reader:
            return self.from_typed(self.reader.convert(raw))
        return self.from_typed(json_values.to_json_text(raw), json.loads)

    def from_typed(self, value: Column, *decoders: Callable[[Any], Any]) -> Column:
        """Convert a typed value and alias it to the target column. Nulls are preserved."""
        converters = [
            converter
            for converter in (*decoders, self.coercion, self.conversion)
            if callable(converter)
        ]

        def convert(current: Any) -> Any:
            for converter in converters:
                current = None if current is None else converter(current)
            return current

        if converters:
            value = make_conversion_udf(
                convert, get_intermediate_type(self.stored_type)
            )(value)
        if self.expression:
            value = F.when(value.isNotNull(), self.expression(value))
        return value.alias(self.column)


@dataclass(frozen=True)
class FieldMapping:
    """The mapped fields, in column order."""

    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"A column is mapped twice among {self.columns}")
        if RUN_ID not in self.columns:
            raise ValueError(f"A mapping needs the run table's key, {RUN_ID}")

    @property
    def columns(self) -> list[str]:
        """The mapped columns of the run table."""
        return [field.column for field in self.fields]

    @property
    def source_keys(self) -> list[str]:
        """The JSON keys that the mapping reads."""
        return list(dict.fromkeys(field.source_key for field in self.fields))

    @property
    def record_schema(self) -> StructType:
        """The expected schema of the columns that the mapping reads from typed run records."""
        column_types = {
            field.record_column or field.column: field.reader.data_type
            for field in self.fields
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    @property
    def record_columns(self) -> list[str]:
        """The column names in :attr:`record_schema`."""
        return self.record_schema.names

    @property
    def table_schema(self) -> StructType:
        """The run table's schema: a surrogate key, the mapped fields, and the row's last write timestamp."""
        schema = StructType().add("id", LongType())
        for field in self.fields:
            schema.add(field.column, field.stored_type)
        return schema.add("recorded_at", TimestampType())

    def columns_with(self, *coercions: Coercion) -> list[str]:
        """Return the columns that use one of ``coercions``."""
        return [field.column for field in self.fields if field.coercion in coercions]

    def adding(self, *fields: Field) -> "FieldMapping":
        """Return a new mapping with ``fields`` appended."""
        return FieldMapping(self.fields + fields)

    def only(self, *columns: str) -> "FieldMapping":
        """Return a new mapping with only the given columns."""
        return FieldMapping(
            tuple(self.fields[self.columns.index(column)] for column in columns)
        )

    def without(self, *columns: str) -> "FieldMapping":
        """Return a new mapping without the given columns."""
        if unknown_cols := set(columns) - set(self.columns):
            raise ValueError(f"Not mapped: {sorted(unknown_cols)}")
        return FieldMapping(
            tuple(field for field in self.fields if field.column not in columns)
        )


# Maps the job service's JSON keys to their target columns, types and constraints.
RUN_FIELDS = FieldMapping(
    (
        Field("JobName", "job_name", TEXT, required=True, max_length=255),
        Field("Id", "job_run_id", TEXT, required=True, max_length=255),
        Field("JobRunState", "job_state", TEXT, required=True, max_length=50),
        Field("StartedOn", "started_on", TIME),
        Field("CompletedOn", "completed_on", TIME),
        Field("ExecutionTime", "execution_time_seconds", DOUBLE, DecimalType(12, 2)),
        Field("ErrorMessage", "error_message", TEXT),
        Field("MaxCapacity", "max_capacity", DOUBLE, DecimalType(8, 2)),
        Field("AllocatedCapacity", "allocated_capacity", BIGINT, IntegerType()),
        Field("DPUSeconds", "dpu_seconds", DOUBLE, DecimalType(14, 4)),
    )
)


def map_records(
    records: DataFrame, mapping: FieldMapping, *passthrough_cols: Column | str
) -> DataFrame:
    """Select ``passthrough_cols`` and the mapped fields from typed run records, dropping all other columns."""
    mapped_cols = [
        field.from_typed(F.col(field.record_column or field.column))
        for field in mapping.fields
    ]
    return records.select(*passthrough_cols, *mapped_cols)
